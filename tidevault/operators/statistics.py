"""Skew-resistant medians, distinct counts and heavy hitters that split groups across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tidevault.operators.ordered import OrderedGroups, group_sum, previous, running_sum

# Ratio of the values a frequent-items sketch tracks to the values it may need to return.
_SKETCH_SLACK = 25


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``median`` of non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` buffers a group's distinct values in one task's memory. This builds
    a histogram instead and locates the median with a cumulative count.
    """
    non_null_df = df.filter(isnotnull(value_col))
    histogram_df = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    ranked_df = OrderedGroups.of(non_null_df, keys, [value_col]).scan(
        histogram_df, _through=running_sum("_rows"), _total=group_sum("_rows")
    )
    running_count = col("_through")
    total = col("_total")
    is_middle_value = (2 * running_count >= total) & (
        2 * (running_count - col("_rows")) <= total
    )
    return (
        ranked_df.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def nested_distinct_counts(
    df: DataFrame, keys: Sequence[str], **levels: Sequence[str]
) -> DataFrame:
    """Return each key's row count (``rows``) and exact distinct counts at increasing granularity.

    Each level lists the columns it adds to the previous level. Comparisons are null-safe. After
    one sort by all levels, a row is counted at each level where it differs from the previous row.
    """
    coarsest_cols, *finer_levels = levels.values()
    order_by = [name for columns in finer_levels for name in columns]
    df = df.select(*keys, *coarsest_cols, *order_by)
    groups = OrderedGroups.of(df, [*coarsest_cols, *keys], order_by)
    # Exact duplicates can't be split across slices, so pre-aggregate them if any key is hot.
    unit_count_df = df.withColumn("count", lit(1))
    counted_df = df.groupBy(df.columns).count() if groups.hot else unit_count_df
    is_new, count_exprs = isnull("_before"), []
    for level, columns in levels.items():
        for name in [name for name in columns if name in order_by]:
            is_new |= ~equal_null(name, col("_before")[name])
        count_exprs.append(count_if(is_new).alias(level))
    scanned_df = groups.scan(counted_df, _before=previous(struct(order_by)))
    return scanned_df.groupBy(*keys).agg(F.sum("count").alias("rows"), *count_exprs)


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], value_col: str, min_share: float
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of each key's non-null rows.

    The result has the keys, the value, its ``row_estimate`` and the key's exact ``total_rows``.
    Each task emits one frequent-items sketch per key, so raw values are never shuffled. Estimates
    never undercount, and overcount by at most a small fraction of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col(value_col), lit(top_k), lit(_SKETCH_SLACK * top_k)
    )
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys)
        .agg(count("*").alias("total_rows"), sketch.alias("top"))
        .select(*keys, inline("top").alias(value_col, "row_estimate"), "total_rows")
        .filter(col("row_estimate") / col("total_rows") >= min_share)
    )
