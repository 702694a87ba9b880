"""Point-in-time claim features as of the report time, plus each claim's outcome labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    struct,
    unix_micros,
    zeroifnull,
)

from tidevault.functions.money import null_if_non_finite
from tidevault.functions.text import normalize_code, unknown_if_null
from tidevault.functions.times import utc_day
from tidevault.operators.joins import as_of_join
from tidevault.plans.specs import ARRIVAL_ORDER, EVENT_TIME
from tidevault.vault.history import RECENCY_ORDER, filter_valid_events, versions

EARLY_DAYS = 30
CATEGORICAL_FEATURE = "policy_kind"

CONTEXT_FEATURES = ("log_premium", "no_premium", "risk_level", "no_risk")
TIMING_FEATURES = ("is_early", "is_outside_term", "log_delay")
AMOUNT_FEATURES = ("log_amount", "no_amount")


def build_claim_features(
    claims: DataFrame, policies: DataFrame, risks: DataFrame
) -> DataFrame:
    """Return one row per timestamped claim with its features, ``reported_at`` and outcome.

    To prevent data leakage, features use only the claim's first version and the policy and risk
    events dated at or before it. Features are never null. The outcome columns ``fraud_label`` and
    ``claim_amount`` come from the latest version.
    """
    first_version_order = struct(-unix_micros(EVENT_TIME), *ARRIVAL_ORDER)
    report_fields = struct(
        "policy_id", "claim_date", col("claim_amount").alias("reported_amount")
    )
    outcome_fields = struct(col("fraud_flag").alias("fraud_label"), "claim_amount")
    enriched_df = (
        filter_valid_events(claims, "claim_id")
        .groupBy("claim_id")
        .agg(
            F.min(EVENT_TIME).alias("reported_at"),
            max_by(report_fields, first_version_order).alias("report"),
            max_by(outcome_fields, struct(*RECENCY_ORDER)).alias("outcome"),
        )
        .select("claim_id", "reported_at", "report.*", "outcome.*")
    )
    enriched_df = _join_as_of_report(
        enriched_df, policies, "policy_type", "premium_amount", "start_date", "end_date"
    )
    enriched_df = _join_as_of_report(
        enriched_df,
        risks.filter(isnotnull(null_if_non_finite("risk_score"))),
        "risk_score",
    )

    loss_date = col("claim_date")
    policy_age_days = datediff(loss_date, "start_date")
    report_delay_days = greatest(datediff(utc_day("reported_at"), loss_date), lit(0))
    log_premium = log(null_if_non_finite("premium_amount"))
    log_amount = log(null_if_non_finite("reported_amount"))
    feature_exprs = {
        "log_premium": log_premium,
        "no_premium": log_premium.isNull(),
        "risk_level": clamp(col("risk_score") / 100, 0, 1),
        "no_risk": isnull("risk_score"),
        "is_early": F.abs(policy_age_days) < EARLY_DAYS,
        "is_outside_term": (policy_age_days < 0) | (loss_date > col("end_date")),
        "log_delay": log1p(report_delay_days),
        "log_amount": log_amount,
        "no_amount": log_amount.isNull(),
    }
    return enriched_df.select(
        "claim_id",
        "reported_at",
        "fraud_label",
        "claim_amount",
        unknown_if_null(normalize_code("policy_type")).alias(CATEGORICAL_FEATURE),
        *[
            zeroifnull(expr.cast("double")).alias(name)
            for name, expr in feature_exprs.items()
        ],
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _join_as_of_report(
    claims: DataFrame, events: DataFrame, *columns: str
) -> DataFrame:
    """Add columns from the latest event on the claim's policy at or before ``reported_at``."""
    versions_df = versions(events, "policy_id").select(
        "policy_id", EVENT_TIME, *columns
    )
    joined_df = as_of_join(
        claims,
        versions_df,
        on="policy_id",
        at="reported_at",
        since=EVENT_TIME,
        row_id="claim_id",
    )
    return joined_df.drop(EVENT_TIME)
