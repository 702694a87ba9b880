"""Detect hot keys, which have too many rows for a single task.

Hot keys are estimated from a small sample. The estimate only controls how work is partitioned: a
missed or overestimated key affects performance, never correctness.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SLICE_ROWS_SETTING = "spark.tidevault.sliceRows"
DEFAULT_SLICE_ROWS = 5_000
# Caps the rows collected to the driver and anything later broadcast per hot key or slice. Samples
# that exceed the cap are downsampled, which produces larger slices.
MAX_SAMPLE_ROWS = 16_384
# Slices are small so they distribute evenly. A key needs this many to be worth splitting.
_MIN_SLICES = 20
# After downsampling, slices are larger and a non-skewed key is still rarely sampled this often.
_MIN_LARGE_SLICES = 3


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame, identified by hash.

    Attributes:
        is_hot: whether a row has a hot key.
        cuts: slice boundaries, as an ascending array of the sampled hot rows' ``position`` values.
        position: a row's sort key, made up of its key hash followed by the ordering columns.
    """

    is_hot: Column
    position: Column
    cuts: Column
    cut_count: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        max_slice_rows: int | None = None,
    ) -> Self | None:
        """Detect hot keys by sampling one row per slice in one pass. Return None if none is hot."""
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        key_hash = xxhash64(*keys)
        position = struct(key_hash.alias("_key"), *order_by)
        positions_df = (
            rows.select(*keys, *order_by)
            .sample(1 / min(slice_rows, max_slice_rows or slice_rows), seed=0)
            .select(position.alias("at"))
        )
        sample = (
            positions_df.groupBy("at")
            .agg(F.count("*").alias("hits"))
            .orderBy(desc("hits"), F.hash("at"))
            .limit(MAX_SAMPLE_ROWS)
            .select(col("at._key").alias("key"), "hits", to_json("at").alias("json"))
            .collect()
        )
        key_counts = Counter()
        for row in sample:
            key_counts[row.key] += row.hits
        # Without ordering columns, the limit drops the rarest keys and leaves other counts intact.
        threshold = (
            _MIN_LARGE_SLICES
            if order_by and len(sample) == MAX_SAMPLE_ROWS
            else _MIN_SLICES
        )
        hot_hashes = {key for key, count in key_counts.items() if count >= threshold}
        if not hot_hashes:
            return None
        boundaries = [row.json for row in sample if row.key in hot_hashes]
        array_type = ArrayType(positions_df.schema["at"].dataType)
        sorted_boundaries = sort_array(
            from_json(lit(f"[{','.join(boundaries)}]"), array_type)
        )
        return cls(
            key_hash.isin(hot_hashes), position, sorted_boundaries, len(boundaries)
        )

    def slice_number(self) -> Column:
        """Return the number of slice boundaries at or before a row, using binary search.

        The result depends only on the row's values, so it is deterministic across task retries.
        """
        strides = lit(
            [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        )

        def advance(count: Column, stride: Column) -> Column:
            can_advance = try_element_at(self.cuts, count + stride) <= self.position
            return when(can_advance, count + stride).otherwise(count)

        return aggregate(strides, lit(0), advance)
