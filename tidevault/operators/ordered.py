"""Skew-tolerant window functions over ordered groups of any size.

A regular window sorts each group in one task, which becomes a straggler when a single policy holds
a third of all bookings. ``OrderedGroups`` range-partitions large groups into slices by sort order.
Each slice is windowed in its own task and then combined with a carry value aggregated from the
group's other slices, so the result is identical to that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    reverse,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tidevault.operators.skew import HotKeys

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps so that it can be computed per slice.

    Attributes:
        within: computes the local value over the window of a single slice.
        summary: aggregates a slice into one value, given the rows' sort key.
        carry: computes the value carried in from other slices, given a window over their summaries.
        combine: merges the local value with the carry, which may be null.
        finish: unwraps the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda value: value


def running_count() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row, treating nulls as 0."""
    value = zeroifnull(value)
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def running_max(value: Column | str, *, inclusive: bool = True) -> SlicedWindowFunction:
    """Return the cumulative maximum, including the current row if ``inclusive`` is true."""
    frame = _FRAME_THROUGH_CURRENT if inclusive else _FRAME_BEFORE_CURRENT
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(window.rowsBetween(*frame)),
        summary=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        combine=greatest,
    )


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the row's entire group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_FRAME_UNBOUNDED)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        combine=lambda local, group_total: coalesce(group_total, local),
    )


def last_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value through the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda last_values, window: last(last_values, True).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        combine=coalesce,
    )


def preceding_items(array_column: str, count: int) -> SlicedWindowFunction:
    """Return the last ``count`` elements of the preceding rows' arrays, which must be non-empty."""

    def collect_preceding(arrays: Column | str, window: WindowSpec) -> Column:
        return array_tail(
            flatten(collect_list(arrays).over(window.rowsBetween(-count, -1))), count
        )

    def summarize(sort_key: Column) -> Column:
        sorted_rows = sort_array(collect_list(struct(sort_key, array_column)))
        return array_tail(flatten(sorted_rows[array_column]), count)

    def combine(local: Column, carry: Column) -> Column:
        return coalesce(array_tail(concat(carry, local), count), local)

    return SlicedWindowFunction(
        lambda window: collect_preceding(array_column, window),
        summarize,
        collect_preceding,
        combine,
    )


def array_tail(array: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(array), 1, count))


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value (lag), or null for a group's first row."""
    return _adjacent_row_value(value, lag, max_by)


def following(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value (lead), or null for a group's last row."""
    return _adjacent_row_value(value, lead, min_by)


def _adjacent_row_value(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped_value = named_struct(lit("value"), value)
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summary=lambda sort_key: boundary_agg(wrapped_value, sort_key),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=coalesce,
        finish=lambda wrapper: wrapper["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups defined by ``keys``, sorted ascending by ``order``, with split points for hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Detect hot keys and choose split points that follow the distribution of their rows.

        Split points affect only performance, so ``rows`` can be any cheap DataFrame distributed
        like the one to be scanned, such as the events before deduplication.
        """
        return cls(keys, order_by, HotKeys.find(rows, keys, order_by))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so a scan and its upstream steps share a shuffle."""
        return rows if self.hot else rows.repartition(*self.keys)

    def scan(self, rows: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function."""
        if not self.hot:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: fn.finish(fn.within(window)) for name, fn in window_fns.items()}
            )

        # Small groups have a null slice id, so they match no carry in the join.
        is_hot = self.hot.is_hot
        slice_id = struct(*self.keys, self.hot.slice_number().alias("_number"))
        carries_df = self._carries(
            rows.filter(is_hot).withColumn("_slice", slice_id), window_fns
        )
        window = Window.partitionBy(*self.keys, "_slice._number").orderBy(*self.order)
        local_exprs = {
            f"_own_{name}": fn.within(window) for name, fn in window_fns.items()
        }
        result_exprs = {
            name: fn.finish(fn.combine(col(f"_own_{name}"), col("_carry")[name]))
            for name, fn in window_fns.items()
        }
        # Join the carries after the window to avoid shuffling a copy with every row.
        return (
            rows.withColumn("_slice", when(is_hot, slice_id))
            .withColumns(local_exprs)
            .join(broadcast(carries_df), "_slice", "left")
            .withColumns(result_exprs)
            .drop("_slice", "_carry", *local_exprs)
        )

    def _carries(
        self, sliced_df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one carry row per hot-key slice, at most ``2 * MAX_SAMPLE_ROWS`` in total."""
        sort_key = struct(*self.order)
        summaries_df = sliced_df.groupBy("_slice").agg(
            *[fn.summary(sort_key).alias(name) for name, fn in window_fns.items()]
        )
        group_keys = [col("_slice")[key] for key in self.keys]
        window = Window.partitionBy(*group_keys).orderBy("_slice._number")
        carry_exprs = {
            name: fn.carry(col(name), window) for name, fn in window_fns.items()
        }
        return summaries_df.withColumns(carry_exprs).select(
            "_slice", struct(*window_fns).alias("_carry")
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, computed over each key's rows in ascending order."""
    return OrderedGroups.of(rows, keys, order_by).scan(rows, **window_fns)
