"""Detect policies on which several claims are reported in quick succession.

Reports are bucketed into time slots as long as the maximum gap, so all reports in a slot belong to
the same burst. A slot stores only its first and last timestamps and a count, regardless of the
policy's volume. A report adds to its burst's claim count unless the previous report of the same
claim is also in that burst, so counts are also grouped by the slot of that previous report.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tidevault.functions.times import MICROS_PER_DAY, micros_between, period_number
from tidevault.operators.joins import filter_by_keys
from tidevault.plans.specs import EVENT_TIME
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.alerts import CLAIM_CREATED_EVENT
from tidevault.streaming.batches import (
    for_each_batch,
    track_distinct_values,
    with_materialized_batch,
)

MAX_GAP_DAYS = 7
MIN_CLAIMS = 3


def maintain_bursts(
    lakehouse: Lakehouse, claims: DataFrame, *, every: str | None = None
) -> Table:
    """Maintain a table of all claim bursts, including those still open.

    An arbitrarily late report can merge two bursts, which a watermarked session window would miss.
    Instead, each batch appends slot changes and recomputes its policies' bursts from the slots.
    """
    bursts_table, slots_table = map(
        lakehouse.change_log, ("claim_bursts", "claim_report_slots")
    )
    reports = claims.filter(col("event_type") == CLAIM_CREATED_EVENT)
    reports = reports.select("policy_id", "claim_id", EVENT_TIME).dropna()
    report_times = track_distinct_values(
        reports, ["policy_id", "claim_id"], col(EVENT_TIME)
    )

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        slots_table.append(_compute_slot_changes(df), batch)
        # Bursts only grow, so a policy's existing rows always have replacements and need no delete.
        bursts_table.append(
            _find_bursts(filter_by_keys(slots_table.read(), df.select("policy_id"))),
            batch,
        )

    slots_table.create_if_missing(_compute_slot_changes(report_times).schema)
    bursts_table.create_if_missing(
        _find_bursts(slots_table.read()).schema, ["policy_id"]
    )
    for_each_batch(
        lakehouse,
        "claim_bursts",
        report_times,
        with_materialized_batch(process_batch),
        stateful=True,
        every=every,
    )
    return bursts_table


def _compute_slot_changes(report_times: DataFrame) -> DataFrame:
    """Compute slot deltas by retracting each claim's earlier reports and adding its current set."""

    def build_deltas(timestamps: Column, sign: int) -> Column:
        return transform(
            timestamps,
            lambda timestamp, index: struct(
                timestamp.alias("time"),
                period_number(timestamp, MAX_GAP_DAYS).alias("slot"),
                period_number(get(timestamps, index - 1), MAX_GAP_DAYS).alias(
                    "previous_slot"
                ),
                lit(sign).alias("reports"),
            ),
        )

    deltas = concat(build_deltas(col("times"), 1), build_deltas(col("earlier"), -1))
    return (
        report_times.withColumn("times", sort_array(concat("earlier", "new")))
        .select("policy_id", inline(deltas))
        .groupBy("policy_id", "slot", "previous_slot")
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.sum("reports").alias("reports"),
        )
    )


def _find_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize each policy's reports and return sessions with at least ``MIN_CLAIMS`` claims."""
    policy_window = Window.partitionBy("policy_id").orderBy("first")
    previous_end = F.max("last").over(
        policy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(previous_end, "first") <= MAX_GAP_DAYS * MICROS_PER_DAY
    )
    is_repeat = col("previous_slot") >= period_number("burst_start", MAX_GAP_DAYS)
    return (
        slots.withColumn("opens", when(is_within_gap, None).otherwise(col("first")))
        .withColumn("burst_start", F.max("opens").over(policy_window))
        .groupBy("policy_id", "burst_start")
        .agg(
            F.max("last").alias("burst_end"),
            F.sum(when(is_repeat, 0).otherwise(col("reports"))).alias("claim_count"),
        )
        .filter(col("claim_count") >= MIN_CLAIMS)
    )
