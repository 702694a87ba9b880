"""Match paid claims with their payout bookings across two streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tidevault.concurrency import run_in_parallel
from tidevault.functions.times import MICROS_PER_DAY, period_number
from tidevault.operators.frames import schema_of, union_all
from tidevault.operators.joins import lookup_join, filter_by_keys
from tidevault.operators.ordered import following, last_non_null, running_sum, scan
from tidevault.plans.specs import EVENT_TIME
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import PARTITION, MicroBatch, Table
from tidevault.streaming.batches import for_each_batch, with_materialized_batch

MAX_DAYS_TO_BOOK = 7

_MATCH_SCHEMA = schema_of(
    claim_id=StringType(),
    policy_id=StringType(),
    paid_at=TimestampType(),
    claim_amount=DoubleType(),
    matches=LongType(),
    booking_id=StringType(),
    booked_at=TimestampType(),
)
_JOIN_KEYS = ("policy_id", "claim_amount")
_PAYMENT_COLUMNS = ("claim_id", "policy_id", "paid_at", "claim_amount")
_PAYOUT_COLUMNS = ("booking_id", "policy_id", "booked_at", "claim_amount")
_JOIN_SIDES = {
    "claim_payments": (_PAYMENT_COLUMNS, "paid_at"),
    "claim_payouts": (_PAYOUT_COLUMNS, "booked_at"),
}
# A slot is a time bucket of MAX_DAYS_TO_BOOK days, so a match is in the same slot or the next.
_SLOTS_PER_PARTITION = 8


def match_payments(payments: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return each payment with its number of matching payout bookings and the earliest match.

    A match has the same policy and amount and is booked within ``MAX_DAYS_TO_BOOK`` days after
    the payment. A policy can pay the same amount many times, so this uses a sweep line to avoid a
    many-to-many join. Both sides are unioned and scanned in reverse time order per join key. A
    payout becomes active at its booking time and expires ``MAX_DAYS_TO_BOOK`` days further into
    the scan, or at the next version of the same booking. A running sum then counts the active
    bookings at each payment, and the most recently activated one is the earliest match.
    """
    payout_versions = scan(
        payouts.withColumn("tick", -unix_micros("booked_at")),
        [*_JOIN_KEYS, "booking_id"],
        ["tick"],
        taken_over=following("tick"),
    )
    end_tick = least(col("tick") + MAX_DAYS_TO_BOOK * MICROS_PER_DAY + 1, "taken_over")
    boundaries = array(
        struct("tick", lit(1).alias("change")),
        struct(end_tick.alias("tick"), lit(-1).alias("change")),
    )
    activated_payout = when(col("change") > 0, struct("booking_id", "booked_at"))
    payout_deltas = (
        payout_versions.select(*_PAYOUT_COLUMNS, inline(boundaries))
        .groupBy(*_JOIN_KEYS, "tick")
        .agg(F.sum("change").alias("change"), F.min(activated_payout).alias("payout"))
    )
    # Payout rows have a null claim_id, so they sort before payments with the same tick.
    timeline = scan(
        union_all(
            [payments.withColumn("tick", -unix_micros("paid_at")), payout_deltas]
        ),
        _JOIN_KEYS,
        ["tick", "claim_id"],
        matches=running_sum("change"),
        nearest=last_non_null("payout"),
    )
    return (
        timeline.filter(isnotnull("claim_id"))
        .withColumn("earliest", when(col("matches") > 0, col("nearest")))
        .select(*_PAYMENT_COLUMNS, "matches", "earliest.*")
    )


def maintain_payout_matches(
    lakehouse: Lakehouse,
    claims: DataFrame,
    bookings: DataFrame,
    *,
    every: str | None = None
) -> Table:
    """Maintain a table of payments and their matches, regardless of which side arrives first.

    Both sides are stored, partitioned by time. Each micro-batch recomputes matches only for
    payments with its join keys in the affected time slots, and prunes all unrelated partitions.
    """
    matches = lakehouse.change_log("payout_matches")
    partition = floor(col("slot") / _SLOTS_PER_PARTITION).cast("string")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        slot = period_number(coalesce("paid_at", "booked_at"), MAX_DAYS_TO_BOOK)
        affected_keys = batch_df.select(
            *_JOIN_KEYS, explode(sequence(slot - 1, slot)).alias("slot")
        )
        lookup_keys = batch_df.select(
            *_JOIN_KEYS, explode(sequence(slot - 1, slot + 1)).alias("slot")
        )
        [partitions] = lookup_keys.agg(collect_set(partition)).first()

        def append_and_read_side(side: str) -> DataFrame:
            table, (columns, time_col) = lakehouse.change_log(side), _JOIN_SIDES[side]
            side_df = _drop_incomplete_rows(batch_df.select(*columns)).distinct()
            side_df = side_df.withColumn(
                "slot", period_number(time_col, MAX_DAYS_TO_BOOK)
            )
            table.append(side_df.withColumn(PARTITION, partition), batch)
            return filter_by_keys(
                table.read(partitions=partitions), lookup_keys
            ).distinct()

        payments, payouts = run_in_parallel(
            lakehouse.spark, append_and_read_side, _JOIN_SIDES
        )
        affected_payments = lookup_join(
            payments, affected_keys.distinct(), affected_keys.columns, "left_semi"
        )
        matches.append(
            match_payments(affected_payments.drop("slot"), payouts.drop("slot")), batch
        )

    matches.create_if_missing(_MATCH_SCHEMA, _PAYMENT_COLUMNS)
    stream = union_all([_extract_payments(claims), _extract_payouts(bookings)])
    for_each_batch(
        lakehouse,
        "payout_matches",
        stream,
        with_materialized_batch(process_batch),
        every=every,
    )
    return matches


def _extract_payments(claims: DataFrame) -> DataFrame:
    paid_claims = claims.filter(col("claim_status") == "PAID")
    return _drop_incomplete_rows(
        paid_claims.withColumnRenamed(EVENT_TIME, "paid_at").select(*_PAYMENT_COLUMNS)
    )


def _extract_payouts(bookings: DataFrame) -> DataFrame:
    payouts = bookings.filter(col("transaction_type") == "CLAIM_PAYOUT").withColumns(
        {"booked_at": col("transaction_date"), "claim_amount": 0 - col("amount")}
    )
    return _drop_incomplete_rows(payouts.select(*_PAYOUT_COLUMNS))


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    for name in df.columns:
        df = df.filter(isnotnull(name))
    return df
