"""Bridge and point-in-time tables that precompute joins between entities for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, isnotnull, lit

from tidevault.operators.joins import as_of_join, lookup_join
from tidevault.operators.snapshots import (
    SnapshotCalendar,
    states_with_snapshot_dates,
    latest_times_by_snapshot,
)
from tidevault.plans.specs import ARRIVAL_ORDER, EVENT_TIME
from tidevault.vault.history import get_latest_events, versions


def build_claim_bridge(
    claims_df: DataFrame,
    policies_df: DataFrame,
    customers_df: DataFrame,
    agents_df: DataFrame,
) -> DataFrame:
    """Return one row per claim with its current policy and that policy's customer and agent."""
    latest_customers_df = get_latest_events(customers_df, "customer_id").select(
        "customer_id",
        col("name").alias("customer_name"),
        lit(True).alias("has_customer"),
    )
    latest_agents_df = get_latest_events(agents_df, "agent_id").select(
        "agent_id", col("region").alias("agent_region"), lit(True).alias("has_agent")
    )
    latest_policies_df = get_latest_events(policies_df, "policy_id").select(
        "policy_id", "policy_type", "customer_id", "agent_id"
    )
    policy_details_df = lookup_join(
        lookup_join(latest_policies_df, latest_customers_df, "customer_id"),
        latest_agents_df,
        "agent_id",
    )
    claim_columns = ("claim_id", "policy_id", "claim_amount", "claim_status")
    return lookup_join(
        get_latest_events(claims_df, "claim_id").select(*claim_columns),
        policy_details_df,
        "policy_id",
    ).select(
        *claim_columns,
        "policy_type",
        "customer_id",
        "customer_name",
        "agent_id",
        "agent_region",
        (isnotnull("has_customer") & isnotnull("has_agent")).alias("is_complete"),
    )


def attribute_bookings(bookings_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Return each current booking with its policy's customer and agent as of the transaction date.

    Amounts stay attributed to that customer and agent even if the policy is later reassigned.
    """
    latest_bookings_df = get_latest_events(bookings_df, "booking_id").select(
        "booking_id", "policy_id", "transaction_date", "amount", "currency"
    )
    policy_versions_df = versions(policies_df, "policy_id").select(
        "policy_id",
        col(EVENT_TIME).alias("policy_load_date"),
        "customer_id",
        "agent_id",
    )
    return as_of_join(
        latest_bookings_df,
        policy_versions_df,
        on="policy_id",
        at="transaction_date",
        since="policy_load_date",
        row_id="booking_id",
    )


def build_point_in_time_table(
    policies_df: DataFrame,
    customers_df: DataFrame,
    agents_df: DataFrame,
    calendar: SnapshotCalendar,
) -> DataFrame:
    """Return the effective policy, customer and agent versions per snapshot date and policy."""

    def join_version_times(
        df: DataFrame, events_df: DataFrame, entity: str
    ) -> DataFrame:
        times_df = latest_times_by_snapshot(
            events_df, f"{entity}_id", EVENT_TIME, calendar
        )
        return lookup_join(
            df, times_df.withColumnRenamed("times", f"{entity}_times"), f"{entity}_id"
        )

    states_df = states_with_snapshot_dates(
        policies_df, "policy_id", EVENT_TIME, ARRIVAL_ORDER, calendar
    )
    states_df = join_version_times(
        join_version_times(states_df, customers_df, "customer"), agents_df, "agent"
    )
    return states_df.withColumn("index", explode("dates")).select(
        calendar.date_at(col("index")).alias("snapshot_date"),
        "policy_id",
        col(EVENT_TIME).alias("policy_load_date"),
        "status",
        "customer_id",
        get("customer_times", "index").alias("customer_load_date"),
        "agent_id",
        get("agent_times", "index").alias("agent_load_date"),
    )
