"""Policy portfolio reports. All reports take typed events and use each entity's current state."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    zeroifnull,
)

from tidevault.functions.money import cents, null_if_non_finite, total
from tidevault.functions.text import unknown_if_null
from tidevault.operators.frames import materialize, union_all
from tidevault.operators.joins import lookup_join
from tidevault.vault.history import get_latest_events

ACTIVE = "ACTIVE"
REJECTED = "REJECTED"


def compute_loss_ratios(
    policies: DataFrame, claims: DataFrame, agents: DataFrame
) -> DataFrame:
    """Compute loss ratios (claims / premiums) by agent region and policy type, with subtotals.

    ``rollup_level`` is 0 for a region and type, 1 for a region and 2 for the grand total. Rejected
    claims are excluded. Claims are pre-aggregated per policy before the join, which avoids
    double-counting premiums and join skew from policies with many claims.
    """
    claim_totals = (
        get_latest_events(claims, "claim_id")
        .filter(~col("claim_status").eqNullSafe(REJECTED))
        .groupBy("policy_id")
        .agg(count("*").alias("claims"), F.sum(cents("claim_amount")).alias("claimed"))
    )
    portfolio = get_latest_events(policies, "policy_id").join(
        claim_totals, "policy_id", "left"
    )
    portfolio = lookup_join(
        portfolio,
        get_latest_events(agents, "agent_id").select("agent_id", "region"),
        "agent_id",
    )
    # Spark's rollup omits the grand total on empty input, so add an all-null placeholder row.
    placeholder = policies.sparkSession.range(1, numPartitions=1).select()
    rollup_level = grouping("region") + grouping("policy_type")
    totals = (
        union_all([portfolio, placeholder])
        .withColumns(
            {name: unknown_if_null(name) for name in ("region", "policy_type")}
        )
        .rollup("region", "policy_type")
        .agg(
            rollup_level.cast("int").alias("rollup_level"),
            count("policy_id").alias("policy_count"),
            total("claims").alias("claim_count"),
            total(cents("premium_amount")).alias("premium_cents"),
            total("claimed").alias("claim_cents"),
        )
    )
    return totals.filter((col("policy_count") > 0) | (col("rollup_level") == 2)).select(
        "rollup_level",
        *totals.drop("rollup_level").columns,
        try_divide("claim_cents", "premium_cents").alias("loss_ratio"),
    )


def get_top_agents(
    policies: DataFrame, agents: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each region's top agents by active premium, with their share of the regional total."""
    agent_totals = (
        get_latest_events(policies, "policy_id")
        .filter(col("status") == ACTIVE)
        .groupBy("agent_id")
        .agg(
            count("*").alias("policy_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum(cents("premium_amount")).alias("premium_cents"),
        )
    )
    agents_with_region = get_latest_events(agents, "agent_id").filter(
        isnotnull("region")
    )
    agent_sales = materialize(
        agent_totals.join(
            agents_with_region.select("agent_id", "name", "region"), "agent_id"
        )
    )
    # Filtering on the rank lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy("region").orderBy(
        desc("premium_cents"), "agent_id"
    )
    top_agents = agent_sales.withColumn(
        "region_rank", row_number().over(rank_window)
    ).filter(col("region_rank") <= top_n)
    region_totals = agent_sales.groupBy("region").agg(
        F.sum("premium_cents").alias("region_cents")
    )
    return top_agents.join(region_totals, "region").select(
        "region",
        "region_rank",
        "agent_id",
        "name",
        "policy_count",
        "customer_count",
        "premium_cents",
        try_divide("premium_cents", "region_cents").alias("region_share"),
    )


def earned_premium(policies: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute earned premium by month and policy type, prorated over each policy's coverage days.

    Coverage is clipped to the reporting period before it is exploded into months, so an open-ended
    policy produces at most one row per reporting month.
    """
    start = col("start_date")
    end = col("end_date")
    month = col("report_month")
    coverage = (
        get_latest_events(policies, "policy_id")
        .filter((start <= end) & (start <= last_day) & (end >= first_day))
        .select(
            "policy_type",
            greatest(start, lit(first_day)).alias("start_date"),
            least(end, lit(last_day)).alias("end_date"),
            (
                zeroifnull(null_if_non_finite("premium_amount"))
                / (datediff(end, start) + 1)
            ).alias("daily"),
        )
    )
    months = sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    exposure_days = datediff(least(end, F.last_day(month)), greatest(start, month)) + 1
    return (
        coverage.withColumn("report_month", explode(months))
        .groupBy("report_month", "policy_type")
        .agg(
            count("*").alias("policy_count"),
            F.sum(exposure_days).alias("exposure_days"),
            F.sum(exposure_days * col("daily")).alias("earned_premium"),
        )
    )
