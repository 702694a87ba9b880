"""Reports on booking amounts. Amounts keep their sign, and currencies are never converted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    xxhash64,
)

from tidevault.functions.money import cents, sum_where
from tidevault.functions.text import normalize_code, unknown_if_null
from tidevault.functions.times import utc_month
from tidevault.operators.joins import lookup_join
from tidevault.operators.ordered import OrderedGroups, running_count, running_sum
from tidevault.vault.history import get_latest_events

COLUMN_OF_TRANSACTION_TYPE = {
    "PREMIUM": "premium_cents",
    "COMMISSION": "commission_cents",
    "REFUND": "refund_cents",
    "CLAIM_PAYOUT": "payout_cents",
}


def aggregate_monthly_bookings(bookings: DataFrame, policies: DataFrame) -> DataFrame:
    """Aggregate current bookings by month, currency and policy type, pivoting transaction type."""
    transactions = (
        get_latest_events(bookings, "booking_id")
        .filter(isnotnull("transaction_date"))
        .select(
            "policy_id",
            utc_month("transaction_date").alias("booking_month"),
            unknown_if_null(normalize_code("currency")).alias("currency"),
            unknown_if_null(normalize_code("transaction_type")).alias("kind"),
            cents("amount").alias("cents"),
        )
    )
    policy_types = get_latest_events(policies, "policy_id").select(
        "policy_id", normalize_code("policy_type").alias("type")
    )
    txn_type = col("kind")
    return (
        lookup_join(transactions, policy_types, "policy_id")
        .groupBy(
            "booking_month", "currency", unknown_if_null("type").alias("policy_type")
        )
        .agg(
            count("*").alias("booking_count"),
            *[
                sum_where(txn_type == type_code, "cents").alias(column)
                for type_code, column in COLUMN_OF_TRANSACTION_TYPE.items()
            ],
            sum_where(~txn_type.isin(*COLUMN_OF_TRANSACTION_TYPE), "cents").alias(
                "other_cents"
            ),
            F.sum("cents").alias("net_cents"),
        )
    )


def build_account_statements(bookings: DataFrame) -> DataFrame:
    """Return current bookings with an entry number and running balance per policy and currency."""
    is_valid = isnotnull("policy_id") & isnotnull("transaction_date")
    account_groups = OrderedGroups.of(
        bookings.filter(is_valid),
        ["policy_id", "currency"],
        ["transaction_date", "booking_id"],
    )
    entry_columns = ("booking_id", "policy_id", "currency", "transaction_date")
    entries = (
        get_latest_events(bookings, "booking_id")
        .filter(is_valid)
        .select(*entry_columns, cents("amount").alias("amount_cents"))
    )
    return account_groups.scan(
        entries, entry_no=running_count(), balance_cents=running_sum("amount_cents")
    ).select(*entry_columns, "entry_no", "amount_cents", "balance_cents")


def estimate_active_policies(
    bookings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct count of policies with bookings per month, per year and overall.

    Each row is added to a single monthly HyperLogLog sketch, and longer periods are unions of
    those sketches. At the default precision the standard error is 0.8%.
    """
    month = col("month")
    periods = array(
        date_format(month, "yyyy-MM"), date_format(month, "yyyy"), lit("ALL")
    )
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("policy_id"), precision_bits)
    return (
        bookings.filter(isnotnull("policy_id") & isnotnull("transaction_date"))
        .groupBy(utc_month("transaction_date").alias("month"))
        .agg(count("*").alias("rows"), sketch.alias("policies"))
        .withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("policies")).alias("policy_estimate"),
        )
    )
