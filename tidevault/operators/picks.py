"""One row per key.

A filter on ``row_number`` is planned as a group limit on both sides of the shuffle: each map
task sends at most one row per key, so a hot key never gathers in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

type Columns = Sequence[Column | str]


def first_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """The row that is least in ``order`` for each key. Nulls are lowest and equal each other."""
    return _top_row_per_key(rows, keys, [asc(column) for column in order])


def last_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """The row that is greatest in ``order`` for each key. Nulls are lowest and equal each other."""
    return _top_row_per_key(rows, keys, [desc(column) for column in order])


def _top_row_per_key(
    rows: DataFrame, keys: Columns, order: Sequence[Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
