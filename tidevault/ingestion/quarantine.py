"""Quarantine messages that cannot be fully loaded, so that producers can fix them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tidevault.ingestion.payloads import (
    find_type_mismatches,
    build_typed_payload,
    with_json_object,
)
from tidevault.operators.merge import insert_new
from tidevault.operators.picks import first_per_key
from tidevault.plans.specs import Topic
from tidevault.sources.broker import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_SCHEMA,
    filter_by_topics,
)
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.tables import Table


def find_invalid_messages(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return the topics' invalid raw messages with their first ``reason`` and ``bad_fields``.

    A single scan parses each message once and validates it against its topic's schema.
    """

    def dispatch_by_topic(build_expr: Callable[[Topic], Column]) -> Column:
        branches = [
            when(col("topic") == topic.broker_topic, build_expr(topic))
            for topic in topics
        ]
        return coalesce(*branches)

    def is_missing_id(topic: Topic) -> Column:
        return (
            build_typed_payload(topic.schema)[topic.key].isNull()
            if topic.key
            else lit(False)
        )

    field_names = [name for topic in topics for name in topic.schema.names]
    bad_fields = dispatch_by_topic(
        lambda topic: find_type_mismatches(
            topic.schema, build_typed_payload(topic.schema)
        )
    )
    reason = (
        when(isnull("msg_value"), "TOMBSTONE")
        .when(~col("well_formed"), "MALFORMED")
        .when(isnotnull("bad_fields"), "MISTYPED")
        .when(dispatch_by_topic(is_missing_id), "NO_ID")
    )
    parsed_df = with_json_object(filter_by_topics(messages, *topics), field_names)
    # Valid messages explode to zero rows, which avoids a filter that would repeat the parsing.
    exploded_reason = explode(array_compact(array(reason))).alias("reason")
    validated_df = parsed_df.withColumn("bad_fields", bad_fields)
    return validated_df.select(*MESSAGE_SCHEMA.names, exploded_reason, "bad_fields")


def quarantine_messages(
    lakehouse: Lakehouse, messages: DataFrame, topics: Sequence[Topic]
) -> Table:
    """Insert the topics' invalid messages into the quarantine table, skipping duplicates."""
    invalid_df = find_invalid_messages(messages, topics)
    table = lakehouse.table(Layer.QUARANTINE, "messages")
    insert_new(
        table,
        first_per_key(invalid_df, MESSAGE_ID_COLUMNS, ["kafka_timestamp"]),
        MESSAGE_ID_COLUMNS,
    )
    return table
