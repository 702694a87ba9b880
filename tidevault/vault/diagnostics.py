"""Vault load diagnostics for merged, overwritten, late and dropped events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType

from tidevault.functions.hashing import (
    fingerprint,
    hash_delimited,
    to_canonical_strings,
    hash_length_prefixed,
)
from tidevault.functions.money import sum_where, total
from tidevault.functions.times import MICROS_PER_DAY, micros_between, utc_month
from tidevault.operators.frames import create_local_df, schema_of, union_all
from tidevault.operators.joins import lookup_join
from tidevault.operators.ordered import OrderedGroups, running_max
from tidevault.operators.skew import HotKeys
from tidevault.operators.statistics import nested_distinct_counts
from tidevault.plans.specs import (
    ARRIVAL_ORDER,
    EVENT_TIME,
    POSITION,
    Link,
    Satellite,
    Topic,
)
from tidevault.vault.history import filter_valid_events
from tidevault.vault.rows import HASH_DIFF, LOAD_DATE, VERSION

# The highest-cardinality column comes first because it makes Spark's sort faster.
_ID_COLUMNS = ("business_key", "entity")
_VERSION_COLUMNS = (EVENT_TIME, *_ID_COLUMNS)
_PAYLOAD_COLUMNS = (*_VERSION_COLUMNS, "fingerprint_1", "fingerprint_2")


def find_version_conflicts(events: Mapping[Topic, DataFrame]) -> DataFrame:
    """Return each business key and event time with conflicting payloads, and the winning event."""
    df = filter_valid_events(_union_entity_events(events), "business_key")
    if not HotKeys.find(df, _VERSION_COLUMNS):
        # Nearly all versions have one row, so drop those early. The aggregations reuse the shuffle.
        rows_per_version = count("*").over(Window.partitionBy(*_VERSION_COLUMNS))
        df = df.withColumn("rivals", rows_per_version).filter(col("rivals") > 1)
    arrival = struct(*ARRIVAL_ORDER, "event_id")
    arrival_bounds = F.min(arrival).alias("first"), F.max(arrival).alias("last")
    return (
        df.distinct()
        .groupBy(*_PAYLOAD_COLUMNS)
        .agg(count("*").alias("messages"), *arrival_bounds)
        .groupBy(*_VERSION_COLUMNS)
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("payloads"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("payloads") > 1)
        .select(
            "entity",
            "business_key",
            EVENT_TIME,
            "messages",
            "payloads",
            col("first.event_id").alias("first_event_id"),
            col("last.event_id").alias("winning_event_id"),
            col("last.kafka_timestamp").alias("settled_at"),
        )
    )


def summarize_late_events(events: Mapping[Topic, DataFrame]) -> DataFrame:
    """Report out-of-order and delayed event counts and maximum lag per entity and arrival month."""
    df = filter_valid_events(_union_entity_events(events), "business_key").select(
        *_VERSION_COLUMNS, *ARRIVAL_ORDER
    )
    groups = OrderedGroups.of(df, _ID_COLUMNS, ARRIVAL_ORDER)
    arrivals = groups.scan(groups.gather(df).distinct(), newest=running_max(EVENT_TIME))
    is_out_of_order = col("newest") > col(EVENT_TIME)
    lag_seconds = unix_seconds(timestamp_micros(micros_between(EVENT_TIME, "newest")))
    is_delayed = micros_between(EVENT_TIME, "kafka_timestamp") > MICROS_PER_DAY
    return arrivals.groupBy(
        "entity", utc_month("kafka_timestamp").alias("arrival_month")
    ).agg(
        count("*").alias("event_count"),
        count_if(is_out_of_order).alias("overtaken"),
        F.max(when(is_out_of_order, lag_seconds)).alias("max_behind_secs"),
        count_if(is_delayed).alias("delayed"),
    )


def reconcile_row_counts(events: Mapping[Topic, DataFrame]) -> DataFrame:
    """Reconcile each entity's source row count with its satellite and hub row counts.

    Rows are deduplicated in stages: by message, payload, version and business key. The number of
    rows a stage removes is the difference between its input and output counts.
    """
    has_id = col("has_id")
    counts = nested_distinct_counts(
        _union_entity_events(events).withColumn("has_id", isnotnull("business_key")),
        ["entity", "has_id"],
        ids=["business_key"],
        versions=[EVENT_TIME],
        payloads=["fingerprint_1", "fingerprint_2"],
        messages=POSITION,
    )
    # An entity without rows must still be reported.
    entity_rows = [{"entity": topic.entity_name} for topic in events]
    counts = union_all(
        [
            counts,
            create_local_df(
                counts.sparkSession, entity_rows, schema_of(entity=StringType())
            ),
        ]
    )
    return counts.groupBy("entity").agg(
        total("rows").alias("source_rows"),
        total(col("rows") - col("messages")).alias("stored_twice"),
        sum_where(~has_id, "messages").alias("rejected"),
        sum_where(has_id, col("messages") - col("payloads")).alias("resent"),
        sum_where(has_id, col("payloads") - col("versions")).alias("overwritten"),
        sum_where(has_id, "versions").alias("satellite_rows"),
        sum_where(has_id, "ids").alias("hub_rows"),
    )


def classify_merge_actions(
    before: DataFrame, after: DataFrame, satellite: Satellite
) -> DataFrame:
    """Label each post-merge satellite row with its ``merge_action``: INSERTED, UPDATED or KEPT."""
    join_keys = [satellite.hub.hash_key, VERSION]
    previous_hash = col("earlier")
    action = (
        when(previous_hash.isNull(), "INSERTED")
        .when(previous_hash != col(HASH_DIFF), "UPDATED")
        .otherwise("KEPT")
    )
    return after.join(
        before.select(*join_keys, col(HASH_DIFF).alias("earlier")), join_keys, "left"
    ).select(
        satellite.hub.hash_key,
        LOAD_DATE,
        *satellite.attributes,
        action.alias("merge_action"),
    )


def rekey_link(events: DataFrame, link: Link) -> DataFrame:
    """Return a link's business key combinations with their conventional and null-safe hash keys.

    ``sharing_old_key`` above 1 marks relationships that collide on the conventional hash key.
    """
    valid_events = events.filter(isnotnull(link.hub.business_key))
    key_strings = to_canonical_strings(events.schema, link.columns)
    combinations = (
        valid_events.select(*link.columns)
        .distinct()
        .withColumn("old_hash_key", hash_delimited(key_strings))
    )
    collisions = combinations.groupBy("old_hash_key").count().filter(col("count") > 1)
    return lookup_join(combinations, collisions, "old_hash_key").select(
        *combinations.columns,
        coalesce("count", lit(1)).alias("sharing_old_key"),
        hash_length_prefixed(key_strings).alias("new_hash_key"),
    )


def _union_entity_events(events: Mapping[Topic, DataFrame]) -> DataFrame:
    """Union all entities' events into a narrow schema, replacing payloads with 128-bit hashes."""
    return union_all(
        df.select(
            lit(topic.entity_name).alias("entity"),
            col(topic.key).cast("string").alias("business_key"),
            EVENT_TIME,
            "event_id",
            *ARRIVAL_ORDER,
            fingerprint(topic.schema.names, seed=1).alias("fingerprint_1"),
            fingerprint(topic.schema.names, seed=2).alias("fingerprint_2"),
        )
        for topic, df in events.items()
    )
