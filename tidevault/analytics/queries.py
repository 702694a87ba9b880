"""Business reports over a directory of exported event tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidevault.analytics import bookings, claims, customers, portfolio
from tidevault.operators.snapshots import SnapshotCalendar
from tidevault.plans.insurer import AGENTS, BOOKINGS, CLAIMS, CUSTOMERS, POLICIES, RISKS
from tidevault.sources.datasets import Dataset

QUARTER_STARTS = SnapshotCalendar(
    date(2023, 4, 1), date(2025, 1, 1), months=3, inclusive=False
)


def loss_ratio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss ratios by region and policy type, with subtotals."""
    events = Dataset(spark, data_dir).events
    return portfolio.compute_loss_ratios(
        events(POLICIES), events(CLAIMS), events(AGENTS)
    )


def agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents by active premium in each region."""
    events = Dataset(spark, data_dir).events
    return portfolio.get_top_agents(events(POLICIES), events(AGENTS))


def earned_premium_monthly(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute earned premium and exposure days by month and policy type.

    Premium is earned evenly over the coverage period, regardless of when it was booked.
    """
    return portfolio.earned_premium(
        Dataset(spark, data_dir).events(POLICIES), first_day, last_day
    )


def bookings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking amounts by month, currency and policy type."""
    events = Dataset(spark, data_dir).events
    return bookings.aggregate_monthly_bookings(events(BOOKINGS), events(POLICIES))


def policy_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each policy's account statement with a running balance.

    There is one account per currency. Corrected or reassigned bookings use only the latest version.
    """
    return bookings.build_account_statements(Dataset(spark, data_dir).events(BOOKINGS))


def approx_active_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of policies with bookings per month, per year and overall."""
    return bookings.estimate_active_policies(Dataset(spark, data_dir).events(BOOKINGS))


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions and the time spent in each status."""
    return claims.summarize_status_transitions(Dataset(spark, data_dir).events(CLAIMS))


def claim_development_triangle(
    spark: SparkSession, data_dir: str, valuations: SnapshotCalendar = QUARTER_STARTS
) -> DataFrame:
    """Build a development triangle of claim costs by loss quarter and valuation date.

    Reserves for recent losses are estimated from the development of older ones.
    """
    return claims.build_development_triangle(
        Dataset(spark, data_dir).events(CLAIMS), valuations
    )


def claim_coverage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each claim's coverage against its policy as of the loss date."""
    events = Dataset(spark, data_dir).events
    return claims.check_coverage_at_loss_date(events(CLAIMS), events(POLICIES))


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate claims to avoid paying the same loss twice."""
    return claims.find_duplicate_claims(Dataset(spark, data_dir).events(CLAIMS))


def claims_by_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by risk category to show whether assessments predict cost and fraud."""
    events = Dataset(spark, data_dir).events
    return claims.aggregate_cost_by_risk_category(events(CLAIMS), events(RISKS))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize policies, claims, bookings and risk assessments in one row per customer."""
    events = Dataset(spark, data_dir).events
    return customers.build_overview(
        *map(events, (CUSTOMERS, POLICIES, CLAIMS, BOOKINGS, RISKS))
    )


def customer_same_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that may be one person or household, based on shared emails and phones.

    Matching is transitive, so groups are candidates for review and should not be merged blindly.
    """
    return customers.find_same_as_groups(Dataset(spark, data_dir).events(CUSTOMERS))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's distance in hops from known fraud.

    A hop is a shared policy, email or phone. Investigators start with the nearest customers.
    """
    events = Dataset(spark, data_dir).events
    return customers.compute_hops_from_fraud(
        events(CUSTOMERS), events(POLICIES), events(CLAIMS)
    )
