"""Monetary amounts arrive as doubles and are summed as integer cents for deterministic totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

# Above this limit, summing even a few amounts in cents would overflow a long.
MAX_AMOUNT = 1e16


def null_if_non_finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < float("inf"), number)


def exceeds_max_amount(amount: Column | str) -> Column:
    """Return whether a finite amount is too large to sum safely in cents."""
    return F.abs(null_if_non_finite(amount)) > MAX_AMOUNT


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    Null, non-finite and out-of-range amounts become 0.
    """
    return zeroifnull(
        F.round(
            when(~exceeds_max_amount(amount), null_if_non_finite(amount)) * 100
        ).cast("long")
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return total(when(condition, value))
