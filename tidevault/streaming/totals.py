"""Streaming aggregation of daily booking totals, with retractions for corrected bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
)
from pyspark.sql.types import DateType, LongType, StringType

from tidevault.functions.money import cents, exceeds_max_amount
from tidevault.functions.times import utc_day
from tidevault.operators.frames import schema_of
from tidevault.plans.specs import POSITION
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.batches import (
    for_each_batch,
    track_distinct_values,
    with_materialized_batch,
)
from tidevault.vault.history import RECENCY_ORDER

INVALID_AMOUNTS_TABLE = "booking_amounts"

_TOTALS_SCHEMA = schema_of(
    booking_date=DateType(),
    currency=StringType(),
    booking_count=LongType(),
    inflow_cents=LongType(),
    outflow_cents=LongType(),
)
_GROUP_KEYS = ("booking_date", "currency")
_METRIC_COLUMNS = ("booking_count", "inflow_cents", "outflow_cents")


def maintain_daily_totals(
    lakehouse: Lakehouse, events: DataFrame, *, every: str | None = None
) -> Table:
    """Maintain a table of booking count, inflow and outflow per day and currency.

    The streaming state holds each booking's versions. Each micro-batch retracts the previous
    version and adds the latest one, so the history is never re-aggregated. The table records
    committed batches, so replaying a batch after a crash is idempotent.

    An amount too large to represent in cents counts as 0, and its event is quarantined.
    """
    totals = lakehouse.table(Layer.LIVE, "bookings_daily")

    def process_batch(bookings: DataFrame, batch: MicroBatch) -> None:
        if totals.includes(batch):
            return
        invalid_df = _get_invalid_amount_versions(bookings)
        if not invalid_df.isEmpty():
            lakehouse.table(Layer.QUARANTINE, INVALID_AMOUNTS_TABLE).append(
                invalid_df, batch
            )
        totals.replace(
            _aggregate_totals(_build_delta_rows(bookings).unionByName(totals.read())),
            batch,
        )

    totals.create_if_missing(_TOTALS_SCHEMA)
    booking_date = utc_day("transaction_date").alias("booking_date")
    version = struct(*RECENCY_ORDER, booking_date, "currency", "amount")
    versions = track_distinct_values(
        events.filter(isnotnull("booking_id")), ["booking_id"], version
    )
    handler = with_materialized_batch(process_batch)
    for_each_batch(
        lakehouse, "bookings_daily", versions, handler, stateful=True, every=every
    )
    return totals


def _get_invalid_amount_versions(bookings: DataFrame) -> DataFrame:
    reason = lit("AMOUNT_OUT_OF_RANGE").alias("reason")
    versions = bookings.select("booking_id", inline("new"))
    return versions.filter(exceeds_max_amount("amount")).select(
        "booking_id", *POSITION, "amount", reason
    )


def _build_delta_rows(bookings: DataFrame) -> DataFrame:
    def build_delta(version: Column, sign: int) -> Column:
        amount = cents(version["amount"])
        return struct(
            *[version[name].alias(name) for name in _GROUP_KEYS],
            lit(sign).cast("long").alias("booking_count"),
            (sign * greatest(amount, lit(0))).alias("inflow_cents"),
            (sign * least(amount, lit(0))).alias("outflow_cents"),
        )

    previous_version = array_max("earlier")
    latest_version = greatest(previous_version, array_max("new"))
    deltas = array(build_delta(col("added"), 1), build_delta(col("withdrawn"), -1))
    return (
        bookings.select(
            latest_version.alias("added"), previous_version.alias("withdrawn")
        )
        .select(inline(deltas))
        .filter(isnotnull("booking_date"))
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    totals = df.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )
    return totals.filter(col("booking_count") > 0)
