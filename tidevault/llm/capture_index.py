"""Merge the sorted capture runs of many archives into one globally ordered index.

Spark range-partitions the captures, so each task receives one segment of every run. The task merges
its segments with a loser tree, using about log2(runs) comparisons per capture. Partitioning uses
the full sort key, so even the captures of a single URL can be spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from tidevault.llm.arrays import find_run_starts

CAPTURE_ORDER = ("url_key", "timestamp", "file", "offset")
CAPTURES_PER_TASK = 250_000


def merge_runs(
    runs_df: DataFrame, captures_per_task: int = CAPTURES_PER_TASK
) -> DataFrame:
    """Merge captures by ``CAPTURE_ORDER``, recording that order in ``part`` and ``position``.

    A run contains the captures of one ``file``, with ``rank`` ascending in that order. None of
    these columns may be null. ``runs_df`` is scanned three times, so it should be materialized.
    """
    parallelism = runs_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(runs_df.count() / captures_per_task))
    segments_df = (
        runs_df.repartitionByRange(num_partitions, *CAPTURE_ORDER)
        .sortWithinPartitions("file", "rank")
        .drop("rank")
    )
    output_schema = StructType(
        [*segments_df.schema, StructField("position", LongType())]
    )
    return segments_df.mapInArrow(_merge_run_segments, output_schema).withColumn(
        "part", spark_partition_id()
    )


def loser_tree_merge[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a stable k-way merge of ascending runs. Items must not be None.

    The runs are the leaves of a tournament tree, and each internal node stores the loser of its
    comparison. When the winning run advances, only its path to the root is recomputed.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_run_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    captures = pa.concat_batches(input_batches)
    row_indices = range(len(captures))
    keys = list(
        zip(
            *(captures[name].to_pylist() for name in CAPTURE_ORDER),
            row_indices,
            strict=True,
        )
    )
    starts = find_run_starts(
        captures["file"].dictionary_encode().indices.to_numpy()
    ).tolist()
    runs = [keys[start:end] for start, end in pairwise([*starts, len(keys)])]
    merged = captures.take([key[-1] for key in loser_tree_merge(runs)])
    yield merged.append_column("position", pa.array(np.arange(len(merged))))
