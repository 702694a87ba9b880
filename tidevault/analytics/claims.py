"""Reports on claim development and coverage. All reports take typed events as input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from tidevault.analytics.portfolio import ACTIVE, REJECTED
from tidevault.functions.money import cents, sum_where
from tidevault.functions.text import normalize_code, unknown_if_null
from tidevault.functions.times import MICROS_PER_DAY, micros_between, utc_day
from tidevault.operators.frames import materialize
from tidevault.operators.joins import as_of_join, lookup_join
from tidevault.operators.ordered import OrderedGroups, previous
from tidevault.operators.picks import last_per_key
from tidevault.operators.snapshots import SnapshotCalendar, states_with_snapshot_dates
from tidevault.operators.statistics import exact_median
from tidevault.plans.specs import ARRIVAL_ORDER, EVENT_TIME
from tidevault.vault.history import (
    RECENCY_ORDER,
    get_latest_events,
    filter_valid_events,
    versions,
)


def summarize_status_transitions(claims: DataFrame) -> DataFrame:
    """Return counts and mean and median days in the prior status for each status transition."""
    claim_groups = OrderedGroups.of(
        filter_valid_events(claims, "claim_id"), ["claim_id"], [EVENT_TIME]
    )
    statuses = (
        versions(claims, "claim_id")
        .select(
            "claim_id", EVENT_TIME, normalize_code("claim_status").alias("to_status")
        )
        .filter(isnotnull("to_status"))
    )
    status_changes = claim_groups.scan(
        statuses, from_status=previous("to_status")
    ).filter(~equal_null("from_status", "to_status"))
    group_keys = ["from_status", "to_status"]
    transitions = materialize(
        claim_groups.scan(status_changes, began=previous(EVENT_TIME))
        .filter(isnotnull("from_status"))
        .select(
            *group_keys, "claim_id", micros_between("began", EVENT_TIME).alias("micros")
        )
    )
    totals = transitions.groupBy(group_keys).agg(
        count("*").alias("transitions"),
        count_distinct("claim_id").alias("claim_count"),
        (avg("micros") / MICROS_PER_DAY).alias("mean_days"),
    )
    return totals.join(
        exact_median(transitions, group_keys, "micros"), group_keys
    ).select(*totals.columns, (col("median") / MICROS_PER_DAY).alias("median_days"))


def build_development_triangle(
    claims: DataFrame, valuations: SnapshotCalendar
) -> DataFrame:
    """Aggregate claim counts and costs by loss quarter as of each valuation date."""
    loss_quarters = (
        get_latest_events(filter_valid_events(claims, "claim_id"), "claim_id")
        .filter(isnotnull("claim_date"))
        .select("claim_id", trunc("claim_date", "quarter").alias("loss_quarter"))
    )
    status = col("claim_status")
    amount = col("cents")
    return (
        states_with_snapshot_dates(
            claims, "claim_id", EVENT_TIME, ARRIVAL_ORDER, valuations
        )
        .join(loss_quarters, "claim_id")
        .withColumn("cents", cents("claim_amount"))
        .withColumn("index", explode("dates"))
        .groupBy(
            "loss_quarter", valuations.date_at(col("index")).alias("valuation_date")
        )
        .agg(
            count("*").alias("reported_claims"),
            sum_where(~status.eqNullSafe(REJECTED), amount).alias("incurred_cents"),
            sum_where(status == "PAID", amount).alias("paid_cents"),
        )
    )


def check_coverage_at_loss_date(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each current claim a ``verdict`` using its policy as of the end of the loss date."""
    policy_events = filter_valid_events(policies, "policy_id").withColumn(
        "day", utc_day(EVENT_TIME)
    )
    daily_terms = last_per_key(
        policy_events, ["policy_id", "day"], RECENCY_ORDER
    ).select(
        "policy_id",
        "day",
        "start_date",
        "end_date",
        col(EVENT_TIME).alias("policy_load_date"),
        col("status").alias("policy_status"),
    )
    known_policies = policies.select(
        "policy_id", lit(True).alias("is_known")
    ).distinct()
    latest_claims = get_latest_events(claims, "claim_id").select(
        "claim_id", "policy_id", "claim_date"
    )
    joined = as_of_join(
        latest_claims,
        daily_terms,
        on="policy_id",
        at="claim_date",
        since="day",
        row_id="claim_id",
    )
    loss_date = col("claim_date")
    coverage_status = (
        when(loss_date.isNull(), "NO_DATE")
        .when(isnull("is_known"), "UNKNOWN_POLICY")
        .when(isnull("policy_load_date"), "NO_VERSION")
        .when(
            (loss_date < col("start_date")) | (loss_date > col("end_date")),
            "OUTSIDE_TERM",
        )
        .when(~col("policy_status").eqNullSafe(ACTIVE), "NOT_ACTIVE")
        .otherwise("COVERED")
    )
    return lookup_join(joined, known_policies, "policy_id").select(
        *latest_claims.columns,
        "policy_load_date",
        "policy_status",
        coverage_status.alias("verdict")
    )


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return current claims with the same policy, loss date and amount as another claim.

    Each row references its group's minimum ID as ``first_claim_id``, avoiding a pairwise self-join.
    """
    match_keys = ["policy_id", "claim_date", "claim_cents"]
    valid_claims = (
        get_latest_events(claims, "claim_id")
        .withColumn("claim_cents", cents("claim_amount"))
        .filter(
            isnotnull("policy_id") & isnotnull("claim_date") & (col("claim_cents") > 0)
        )
        .select("claim_id", *match_keys, "claim_status")
    )
    materialized = materialize(valid_claims)
    groups = materialized.groupBy(match_keys).agg(
        F.min("claim_id").alias("first_claim_id"), count("*").alias("claims_for_loss")
    )
    return lookup_join(
        materialized, groups.filter(col("claims_for_loss") > 1), match_keys, "inner"
    )


def aggregate_cost_by_risk_category(claims: DataFrame, risks: DataFrame) -> DataFrame:
    """Aggregate claims, fraud and cost by the policy's risk category as of the loss date."""
    assessments = last_per_key(
        get_latest_events(risks, "risk_id"),
        ["policy_id", "assessment_date"],
        ["risk_id"],
    ).select(
        "policy_id",
        "assessment_date",
        "risk_score",
        unknown_if_null(normalize_code("risk_category")).alias("category"),
    )
    latest_claims = get_latest_events(claims, "claim_id")
    joined = as_of_join(
        latest_claims,
        assessments,
        on="policy_id",
        at="claim_date",
        since="assessment_date",
        row_id="claim_id",
    )
    return joined.groupBy(
        coalesce("category", lit("UNASSESSED")).alias("risk_category")
    ).agg(
        count("*").alias("claim_count"),
        count_if("fraud_flag").alias("fraud_claims"),
        F.sum(cents("claim_amount")).alias("claim_cents"),
        avg("risk_score").alias("mean_risk_score"),
    )
