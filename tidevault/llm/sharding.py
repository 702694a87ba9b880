"""Shuffle a table of any size into training shards using a two-pass external shuffle.

The first pass partitions the records by a seeded hash into buckets that fit in task memory. The
second shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a
uniform permutation of all records. Shards are contiguous ranges of that permutation, so their row
counts differ by at most one and no task has to hold a whole shard in memory.

The order depends on the records, the seed and the bucket size, but not on the cluster or the
input partitioning. A retried task therefore writes the same rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tidevault.functions.text import quoted
from tidevault.llm.arrays import sizes_to_offsets
from tidevault.operators.frames import materialize, materialize_with_count, schema_of
from tidevault.operators.joins import broadcast_if_small

BUCKET_BYTES = 32 << 20
_ROWS_PER_BATCH = 1024
_COPIES_PER_ROW = 1 << 16


def write_shards(
    records: DataFrame,
    folder: str,
    shard_count: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the records to ``folder/shard=N`` as Parquet and return a DataFrame over the output.

    Adds ``shard`` and ``slot`` (position within the shard), both consecutive from 0, replacing any
    input columns with those names. All rows are written, including duplicates and rows with nulls.
    With fewer rows than shards, the trailing shards are empty. One task runs per ``bucket_bytes``
    of input and needs about three times that in memory; an oversized record only enlarges its own
    bucket.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    records = records.drop("shard", "slot")
    keyed = _with_shuffle_key(records, seed)
    sizes = materialize(keyed.select("key", "size"))
    total_bytes = sizes.agg(zeroifnull(F.sum("size"))).first()[0]
    bucket_count = max(1, math.ceil(total_bytes / bucket_bytes))

    row_counts, largest_bucket_bytes = _compute_bucket_sizes(sizes, bucket_count)
    if largest_bucket_bytes > 2 * bucket_bytes:
        keyed = _salt_duplicates(keyed, sizes, bucket_bytes // 8)
        row_counts, _ = _compute_bucket_sizes(keyed, bucket_count)

    shuffle_fn = partial(
        _shuffle_bucket, offsets=sizes_to_offsets(row_counts), seed=seed
    )
    shuffled_schema = schema_of(
        record=keyed.schema["record"].dataType, position=LongType()
    )
    (
        keyed.withColumn("bucket", _bucket_id(bucket_count))
        .repartitionById(bucket_count, "bucket")
        .mapInArrow(shuffle_fn, shuffled_schema)
        .select("record.*", *_shard_and_slot(int(row_counts.sum()), shard_count))
        .sortWithinPartitions("shard", "slot")
        .write.parquet(folder, partitionBy="shard", compression="zstd")
    )
    output_schema = StructType(
        [*records.schema, *schema_of(slot=LongType(), shard=IntegerType())]
    )
    return records.sparkSession.read.schema(output_schema).parquet(folder)


def _with_shuffle_key(records: DataFrame, seed: int) -> DataFrame:
    """Return each row as a ``record`` struct with its seeded hash ``key`` and ``size`` in bytes."""
    hash_inputs = [lit(seed)]
    size = lit(8 * len(records.columns)).cast("long")
    for field in records.schema:
        value = col(quoted(field.name))
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        value = to_json(value) if is_nested else value
        hash_inputs += [value.isNull(), value]
        if is_nested or isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(value))
    key = xxhash64(*hash_inputs)
    return records.select(
        struct("*").alias("record"), key.alias("key"), size.alias("size")
    )


def _bucket_id(bucket_count: int) -> Column:
    return pmod("key", lit(bucket_count)).cast("int")


def _compute_bucket_sizes(
    keyed: DataFrame, bucket_count: int
) -> tuple[np.ndarray, int]:
    """Return the row count of each bucket and the size of the largest in bytes.

    Collects one row per bucket to the driver.
    """
    bucket_stats = (
        keyed.groupBy(_bucket_id(bucket_count).alias("bucket"))
        .agg(count("*").alias("rows"), F.sum("size").alias("size"))
        .toArrow()
    )
    row_counts = np.zeros(bucket_count, np.int64)
    row_counts[bucket_stats["bucket"].to_numpy()] = bucket_stats["rows"].to_numpy()
    return row_counts, int(bucket_stats["size"].to_numpy().max(initial=0))


def _salt_duplicates(keyed: DataFrame, sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Salt the keys of heavily duplicated records, which would otherwise hash to one bucket.

    Duplicates are counted and then regenerated, each with its own salt. Exploding in two steps
    keeps the intermediate arrays small.
    """
    hot_keys, hot_key_count = materialize_with_count(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > max_bytes)
    )
    hot_keys = broadcast_if_small(hot_keys.select("key"), hot_key_count)
    max_salt = col("copies") - 1
    chunk_starts = sequence(
        lit(0).cast("long"), max_salt, lit(_COPIES_PER_ROW).cast("long")
    )
    salts = sequence("first", least(col("first") + (_COPIES_PER_ROW - 1), max_salt))
    salted = (
        keyed.join(hot_keys, "key", "left_semi")
        .groupBy("key", "size", sha2(to_json("record"), 256))
        .agg(first("record").alias("record"), count("*").alias("copies"))
        .withColumn("first", explode(chunk_starts))
        .repartition("key", "first")
        .withColumn("copy", explode(salts))
        .select("record", xxhash64("key", "copy").alias("key"), "size")
    )
    return keyed.join(hot_keys, "key", "left_anti").unionByName(salted)


def _shuffle_bucket(
    batches: Iterator[pa.RecordBatch], offsets: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    bucket = pa.concat_batches(input_batches)
    input_batches.clear()
    bucket_id = bucket["bucket"][0].as_py()
    positions = np.arange(offsets[bucket_id], offsets[bucket_id + 1])
    if len(positions) != len(bucket):
        raise RuntimeError(
            "the records changed between the two passes; store them first"
        )
    # Input order is nondeterministic, so sort by key before applying NumPy's Fisher-Yates shuffle.
    order = np.argsort(bucket["key"].to_numpy())
    np.random.default_rng([seed % (1 << 64), bucket_id]).shuffle(order)
    for start in range(0, len(order), _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        yield pa.record_batch(
            {
                "record": bucket["record"].take(order[chunk]),
                "position": positions[chunk],
            }
        )


def _shard_and_slot(row_count: int, shard_count: int) -> tuple[Column, Column]:
    """Split positions into contiguous shards, spreading the remainder over the first shards."""
    base_size, remainder = divmod(row_count, shard_count)
    tail_offset = col("position") - remainder * (base_size + 1)
    first_shard = when(tail_offset < 0, 0).otherwise(remainder)
    offset = when(tail_offset < 0, col("position")).otherwise(tail_offset)
    shard_size = when(tail_offset < 0, base_size + 1).otherwise(max(base_size, 1))
    shard = first_shard + call_function("div", offset, shard_size)
    return shard.cast("int").alias("shard"), (offset % shard_size).alias("slot")
