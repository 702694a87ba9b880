"""Monitor message quality while the stream runs, instead of rescanning tables afterwards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StringType

from tidevault.functions.times import utc_day
from tidevault.ingestion.payloads import parse_messages
from tidevault.operators.frames import schema_of
from tidevault.plans.specs import Topic
from tidevault.sources.broker import MessageSource, filter_by_topics
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.batches import for_each_batch


def compute_daily_quality_metrics(
    messages: DataFrame, topics: Sequence[Topic]
) -> DataFrame:
    """Count messages without a business key, by cause, for each topic and arrival date."""
    key_schema = schema_of(**{topic.key: StringType() for topic in topics})
    payload = col("payload")
    well_formed = col("well_formed")
    business_key = coalesce(
        *[
            when(col("topic") == topic.broker_topic, payload[topic.key])
            for topic in topics
        ]
    )
    null_key_count = col("tombstones") + col("malformed") + col("missing_ids")
    return (
        parse_messages(filter_by_topics(messages, *topics), key_schema)
        .groupBy("topic", utc_day("kafka_timestamp").alias("arrival_date"))
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_value")).alias("tombstones"),
            count_if(isnotnull("msg_value") & ~well_formed).alias("malformed"),
            count_if(well_formed & business_key.isNull()).alias("missing_ids"),
        )
        .withColumns(
            {
                "null_id_rate": null_key_count / col("messages"),
                "passed": null_key_count == 0,
            }
        )
    )


def monitor_quality(
    lakehouse: Lakehouse,
    source: MessageSource,
    topics: Sequence[Topic],
    *,
    every: str | None = None,
) -> Table:
    """Maintain a table of the results of ``compute_daily_quality_metrics``."""
    table = lakehouse.change_log("message_quality")
    metrics = compute_daily_quality_metrics(source.stream(*topics), topics)

    def write_batch(df: DataFrame, _: MicroBatch) -> None:
        table.append(df)

    table.create_if_missing(metrics.schema, ["topic", "arrival_date"])
    for_each_batch(
        lakehouse, "message_quality", metrics, write_batch, stateful=True, every=every
    )
    return table
