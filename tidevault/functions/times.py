"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def now() -> datetime:
    return datetime.now(UTC)


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_day(instant: Column | str) -> Column:
    epoch_days = floor(unix_seconds(instant) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(instant), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def period_number(instant: Column | str, days: int) -> Column:
    """Return the index of the timestamp's ``days``-day period, counted from the Unix epoch."""
    micros = unix_micros(instant)
    period_micros = lit(days * MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)
