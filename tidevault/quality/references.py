"""Foreign key diagnostics: orphaned, late-arriving and hot keys.

All declared references are unioned and processed in one query plan, regardless of their number.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import IntegerType, StringType

from tidevault.functions.text import normalize_id
from tidevault.functions.times import seconds_between
from tidevault.operators.frames import create_local_df, schema_of, union_all
from tidevault.operators.joins import lookup_join
from tidevault.operators.statistics import heavy_hitters
from tidevault.plans.specs import Topic

_TARGET_KEYS = ("hub_no", "ref_id")
_LABEL_SCHEMA = schema_of(
    reference_no=IntegerType(), table_name=StringType(), column_name=StringType()
)


class _References:
    """An index of the declared references whose source and target are both in the given topics."""

    def __init__(self, events_by_topic: Mapping[Topic, DataFrame]) -> None:
        self._events = events_by_topic
        self._hub_no = {
            topic.entity.hub: index for index, topic in enumerate(events_by_topic)
        }
        self._declared = [
            (topic, reference)
            for topic in events_by_topic
            for reference in topic.entity.references
            if reference.hub in self._hub_no
        ]

    def mentions(self) -> DataFrame:
        """Return one row per non-null foreign key in each event."""
        foreign_keys_df = union_all(
            self._events[topic].select(
                lit(index).alias("reference_no"),
                lit(self._hub_no[reference.hub]).alias("hub_no"),
                col(reference.column).cast("string").alias("ref_id"),
                col(topic.key).cast("string").alias("own_id"),
                "kafka_timestamp",
            )
            for index, (topic, reference) in enumerate(self._declared)
        )
        return foreign_keys_df.filter(isnotnull("ref_id"))

    def targets(self) -> DataFrame:
        """Return each id in the referenced hubs, with its first arrival time as ``came``."""
        referenced_hubs = {reference.hub for _, reference in self._declared}
        targets_df = union_all(
            events_df.select(
                lit(self._hub_no[topic.entity.hub]).alias("hub_no"),
                col(topic.key).cast("string").alias("ref_id"),
                "kafka_timestamp",
            )
            for topic, events_df in self._events.items()
            if topic.entity.hub in referenced_hubs
        )
        first_arrival = F.min("kafka_timestamp").alias("came")
        return (
            targets_df.filter(isnotnull("ref_id"))
            .groupBy(*_TARGET_KEYS)
            .agg(first_arrival)
        )

    def labelled(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Replace ``reference_no`` with the reference's ``table_name`` and ``column_name``."""
        labels = [
            {
                "reference_no": index,
                "table_name": topic.event_table,
                "column_name": ref.column,
            }
            for index, (topic, ref) in enumerate(self._declared)
        ]
        labels_df = create_local_df(df.sparkSession, labels, _LABEL_SCHEMA)
        return labels_df.join(df, "reference_no", how).drop("reference_no")


def find_orphan_keys(events_by_topic: Mapping[Topic, DataFrame]) -> DataFrame:
    """Return orphaned foreign keys, with a ``likely_id`` if one matches after normalization."""
    references = _References(events_by_topic)
    foreign_keys_df = references.mentions().filter(isnotnull("own_id"))
    targets_df = references.targets()
    normalized_id = normalize_id("ref_id").alias("spelling")
    unmatched_df = (
        lookup_join(foreign_keys_df, targets_df, _TARGET_KEYS, "left_anti")
        .groupBy("reference_no", *_TARGET_KEYS)
        .agg(
            count_distinct("own_id").alias("referrers"),
            F.min("kafka_timestamp").alias("first_seen"),
        )
        .select("*", normalized_id)
    )
    candidates_df = targets_df.groupBy("hub_no", normalized_id).agg(
        F.min("ref_id").alias("likely_id")
    )
    orphans_df = lookup_join(
        unmatched_df, candidates_df, ["hub_no", "spelling"]
    ).select(
        "reference_no",
        col("ref_id").alias("missing_id"),
        "referrers",
        "first_seen",
        "likely_id",
    )
    return references.labelled(orphans_df)


def compute_reference_lag(events_by_topic: Mapping[Topic, DataFrame]) -> DataFrame:
    """Count key pairs with on-time, late and missing targets, and measure lag, per reference."""
    references = _References(events_by_topic)
    pairs_df = (
        references.mentions()
        .filter(isnotnull("own_id"))
        .groupBy("reference_no", *_TARGET_KEYS, "own_id")
        .agg(F.min("kafka_timestamp").alias("first_seen"))
    )
    is_late = col("came") > col("first_seen")
    lag_secs = when(is_late, seconds_between("first_seen", "came"))
    lags_df = (
        lookup_join(pairs_df, references.targets(), _TARGET_KEYS)
        .groupBy("reference_no")
        .agg(
            count("*").alias("pairs"),
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("waited"),
            count_if(isnull("came")).alias("never_came"),
            avg(lag_secs).alias("mean_wait_secs"),
            F.max(lag_secs).alias("max_wait_secs"),
        )
    )
    return references.labelled(lags_df, "left").fillna(
        0, ["pairs", "on_time", "waited", "never_came"]
    )


def find_hot_references(
    events_by_topic: Mapping[Topic, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Return the ids that make up at least ``min_share`` of each reference's non-null values."""
    references = _References(events_by_topic)
    hot_keys_df = heavy_hitters(
        references.mentions(), ["reference_no"], "ref_id", min_share
    )
    return references.labelled(hot_keys_df)
