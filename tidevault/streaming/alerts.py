"""Check newly reported claims against their policies and emit alerts as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tidevault.operators.frames import materialize
from tidevault.operators.joins import lookup_join, filter_by_keys
from tidevault.plans.specs import POSITION
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.batches import for_each_batch, with_materialized_batch

CLAIM_CREATED_EVENT = "CLAIM_CREATED"
EARLY_CLAIM_DAYS = 30
LARGE_PREMIUM_MULTIPLE = 5


def detect_claim_alerts(reports: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row per report and triggered alert. ``policies`` must have one row per policy."""
    claim_date = col("claim_date")
    start_date = col("start_date")
    rules = {
        "UNKNOWN_POLICY": isnull("is_known"),
        "OUTSIDE_TERM": (claim_date < start_date) | (claim_date > col("end_date")),
        "EARLY": datediff(claim_date, start_date).between(0, EARLY_CLAIM_DAYS - 1),
        "LARGE": col("claim_amount") > LARGE_PREMIUM_MULTIPLE * col("premium_amount"),
    }
    alerts = array_compact(
        array([when(condition, name) for name, condition in rules.items()])
    )
    return lookup_join(
        reports, policies.withColumn("is_known", lit(True)), "policy_id"
    ).select(
        *POSITION,
        explode(alerts).alias("alert"),
        "claim_id",
        "policy_id",
        "claim_amount"
    )


def emit_claim_alerts(
    lakehouse: Lakehouse,
    claims: DataFrame,
    policies: DataFrame,
    *,
    every: str | None = None
) -> Table:
    """Append alerts from a stream of claim events to a table, exactly once.

    ``policies`` is the policy dimension, which is read once when the stream starts. Each batch
    joins only the policies it references. Streaming state holds the message positions seen so far,
    for deduplication.
    """
    table = lakehouse.change_log("claim_alerts")
    policy_terms = materialize(
        policies.select("policy_id", "premium_amount", "start_date", "end_date")
    )
    reports = claims.filter(
        isnotnull("claim_id") & (col("event_type") == CLAIM_CREATED_EVENT)
    ).select(*POSITION, "claim_id", "policy_id", "claim_amount", "claim_date")

    def write_batch(df: DataFrame, batch: MicroBatch) -> None:
        table.append(
            detect_claim_alerts(
                df, filter_by_keys(policy_terms, df.select("policy_id"))
            ),
            batch,
        )

    table.create_if_missing(detect_claim_alerts(reports, policy_terms).schema)
    deduplicated = reports.dropDuplicates(list(POSITION))
    for_each_batch(
        lakehouse,
        "claim_alerts",
        deduplicated,
        with_materialized_batch(write_batch),
        stateful=True,
        every=every,
    )
    return table
