"""Idempotent, join-based merges into stored tables. Each creates its target table if missing.

Incoming rows must be unique per key. Keys must not be null; wrap nullable parts in a struct, where
nulls compare equal. Rows that were just aggregated by the same key are not shuffled again.

A streaming micro-batch is usually much smaller than the target table, so streaming callers pass
``sift_by``: the batch's key columns, selected before any shuffle so that they are cheap to read.
A Bloom filter on those keys then prunes the target rows before the join, without shuffling them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tidevault.functions.hashing import fingerprint
from tidevault.operators.frames import materialize, materialize_with_metrics
from tidevault.operators.joins import BloomFilter, anti_join
from tidevault.sources.tables import PARTITION, UNPARTITIONED, Table

# A predicate on a target row and the incoming row with the same key, both passed as structs.
type Comparison = Callable[[Column, Column], Column]

# High enough for a task to write large files even if its rows span every partition.
_CHANGES_PER_TASK = 500_000


class MergeCounts(NamedTuple):
    inserted: int
    updated: int = 0


def insert_new(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    sift_by: DataFrame | None = None,
) -> MergeCounts:
    """Insert rows whose key is not yet in the table. Reads only the table's key columns."""
    snapshot = table.snapshot_or_empty(rows.schema)
    if snapshot.folders:
        target_df = table.read(snapshot)
        if sift_by is not None:
            target_df = BloomFilter.of(sift_by).passing(target_df)
        rows = rows.join(target_df, list(keys), "left_anti")
    return MergeCounts(table.write(snapshot, rows))


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    partition: Column,
    replace_if: Comparison,
    count_if: Comparison | None = None,
    sift_by: DataFrame | None = None,
    gather: bool = True,
) -> MergeCounts:
    """Insert rows with new keys and update existing rows where ``replace_if`` is true.

    Only partitions containing an updated row are rewritten. With ``sift_by``, only the partitions
    for the batch's keys are read.

    Args:
        partition: a short, non-null partition value, such as a month, derived from the key columns.
        count_if: restricts which replacements are reported as updates.
        gather: see ``Table.write``; applies only to the initial load of an empty table.
    """
    snapshot = table.snapshot_or_empty(rows.schema)
    if not snapshot.folders:
        return MergeCounts(
            table.write(snapshot, rows.withColumn(PARTITION, partition), gather=gather)
        )
    if UNPARTITIONED in snapshot.folders:
        # Move unpartitioned rows into their partitions first, or partition pruning would miss them.
        table.write(
            snapshot,
            table.read(snapshot, [UNPARTITIONED]).withColumn(PARTITION, partition),
            [UNPARTITIONED],
        )
        snapshot = table.snapshot()
    if sift_by is None:
        target_df = table.read(snapshot)
    else:
        [batch_partitions] = sift_by.agg(collect_set(partition)).first()
        target_df = BloomFilter.of(sift_by).passing(
            table.read(snapshot, batch_partitions)
        )

    is_update = col("is_update")
    is_reported = (
        count_if(col("stored"), struct(*rows.columns)) if count_if else is_update
    )
    changes_df, (change_count, update_count, reported_count, updated_partitions) = (
        materialize_with_metrics(
            compute_changes(
                target_df, table.checked(rows, snapshot), keys, replace_if
            ).select(*rows.columns, is_update, is_reported.alias("is_reported")),
            F.count_if(is_update),
            F.count_if("is_reported"),
            collect_set(when(is_update, partition)),
        )
    )
    unchanged_df = anti_join(
        table.read(snapshot, updated_partitions),
        changes_df.filter(is_update).select(*keys),
        update_count,
    )
    upserts_df = changes_df.select(*rows.columns).coalesce(
        change_count // _CHANGES_PER_TASK + 1
    )
    merged_df = unchanged_df.unionByName(upserts_df).withColumn(PARTITION, partition)
    table.write(snapshot, merged_df, replacing=updated_partitions, gather=False)
    return MergeCounts(change_count - update_count, reported_count)


def find_merge_candidates(
    rows: DataFrame,
    target_df: DataFrame,
    key_exprs: Mapping[str, Column],
    content_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return all rows for keys that are new or have changed content, plus some false positives.

    Reduces a full history to the rows that may need merging while shuffling only two 64-bit hashes
    per row. Duplicate keys are allowed. ``key_exprs`` and ``content_exprs`` map target column names
    to the expressions that derive them from ``rows``.
    """
    digests = xxhash64(*key_exprs).alias("key"), fingerprint(
        [*key_exprs, *content_exprs], 1
    ).alias("content")
    incoming_df = (
        rows.withColumns({**key_exprs, **content_exprs}).select(*digests).distinct()
    )
    unmatched_df = incoming_df.join(
        target_df.select(*digests).hint("merge"), incoming_df.columns, "left_anti"
    )
    bloom_filter = BloomFilter.of_digests(
        unmatched_df.select("key"), xxhash64(*key_exprs.values())
    )
    return replace(bloom_filter, words=materialize(bloom_filter.words)).passing(rows)


def compute_changes(
    target_df: DataFrame, rows: DataFrame, keys: Sequence[str], replace_if: Comparison
) -> DataFrame:
    """Return the rows an upsert would write, with ``is_update`` and the replaced ``stored`` row.

    Column pruning ensures that only the target fields used by the caller are read.
    """
    row_struct = struct(*rows.columns)
    existing_df = target_df.select(
        *keys, row_struct.alias("stored"), lit(True).alias("is_update")
    )
    joined_df = rows.join(existing_df, list(keys), "left").withColumn(
        "is_update", isnotnull("is_update")
    )
    return joined_df.filter(~col("is_update") | replace_if(col("stored"), row_struct))
