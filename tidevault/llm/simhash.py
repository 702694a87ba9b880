"""Group documents whose SimHash fingerprints differ in at most three bits.

Text is read once; later steps shuffle only 8-byte fingerprints. Fingerprints are deduplicated
before the search, so exact duplicates add no search cost. Distinct fingerprints are bucketed by
their Golay keys (see ``golay``), and each candidate pair is verified by Hamming distance. Each
task emits only a spanning forest of its edges, which preserves connectivity.

Hot keys shared by many near duplicates are split into tiles of bounded size that together still
cover every pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tidevault.llm.arrays import concat_ranges, find_run_starts, slice_batches, spans
from tidevault.llm.columns import empty_if_null, uniform, exclude_doc_ids
from tidevault.llm.forests import (
    MAX_TASK_EDGES,
    Edges,
    find_components,
    build_spanning_forest,
)
from tidevault.llm.golay import MAX_DISTANCE, GolayHasher
from tidevault.operators.frames import materialize, materialize_with_count
from tidevault.operators.joins import broadcast_if_small, lookup_join
from tidevault.operators.picks import first_per_key

SHINGLE_WORDS = 3
HASH_SEED = 42
TILE_ROWS = 1024
_SAMPLES_PER_TILE = 32
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are grouped but never supply the ``component_id``, so it is null
    for a group containing only such rows. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = find_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(isnotnull("component") | (col("copies") > 1))
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("group"),
        )
    )
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    assignments, count = materialize_with_count(
        lookup_join(members, component_ids, "group").select(
            "fingerprint", "component_id"
        )
    )
    return fingerprints.join(
        broadcast_if_small(assignments, count), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Ties between rows with the same id go to the text that sorts first. Rows with a null id cannot
    be distinguished by id and are all kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_canonical = col("leads")
    duplicate_ids, tied_id_count = materialize_with_count(
        groups.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("component_id")).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter(~is_canonical | (col("rows") > 1)),
        where=is_canonical,
    )
    unique_docs = exclude_doc_ids(docs, duplicate_ids)
    if not tied_id_count:
        return unique_docs
    tied_ids = broadcast_if_small(
        duplicate_ids.filter(is_canonical).select("doc_id"), tied_id_count
    )
    tied_docs = docs.select("doc_id", struct("*").alias("doc")).join(
        tied_ids, "doc_id", "left_semi"
    )
    return unique_docs.union(
        first_per_key(tied_docs, ["doc_id"], ["doc.text"]).select("doc.*")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Words are split on ASCII whitespace, and only A-Z are lowercased. A text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    texts = docs.select(
        col("doc_id").cast("long"), empty_if_null("text").cast("binary").alias("text")
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return texts.mapInArrow(fingerprint_fn, "doc_id long, fingerprint long")


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``src``, ``dst``) edges with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all pairs only up to a distance of {MAX_DISTANCE}"
        )
    add_keys = partial(_bucket_key_batches, hasher=GolayHasher())

    def with_bucket_keys(df: DataFrame) -> DataFrame:
        schema = "key long, fingerprint long, is_home boolean"
        return df.select("fingerprint").mapInArrow(add_keys, schema)

    # Sampling only affects partitioning. Misestimating a key's size never drops a pair.
    sample_rate = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    hot_keys, hot_key_count = materialize_with_count(
        with_bucket_keys(
            distinct_fingerprints.filter(uniform(0, "fingerprint") < sample_rate)
        )
        .groupBy("key")
        .agg(ceil(F.count("*") / (sample_rate * tile_rows)).alias("shares"))
        .filter(col("shares") > 1)
    )
    # Salt hot keys and give each pair of salts its own tile, so all pairs are still compared.
    salt_count = coalesce("shares", lit(1))
    salt = pmod(F.hash("fingerprint"), salt_count)
    tile = least(salt, "other") * salt_count + greatest(salt, "other")
    return (
        with_bucket_keys(distinct_fingerprints)
        .join(broadcast_if_small(hot_keys, hot_key_count), "key", "left")
        .withColumn("other", explode(sequence(lit(0).cast("long"), salt_count - 1)))
        .select(xxhash64("key", tile).alias("bucket"), "fingerprint", "is_home")
        .repartition("bucket")
        .sortWithinPartitions("bucket", desc("is_home"))
        .mapInArrow(
            partial(_edge_batches, max_distance=max_distance), "src long, dst long"
        )
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, np.int64)}
        )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _bucket_key_batches(
    batches: Iterator[pa.RecordBatch], hasher: GolayHasher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = hasher.keys(batch["fingerprint"].to_numpy())
        columns = [np.concatenate(parts) for parts in zip(*tables, strict=True)]
        yield pa.record_batch(columns, ["key", "fingerprint", "is_home"])


def _edge_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    return build_spanning_forest(
        edges
        for batch in _align_batches_to_buckets(batches)
        for edges in _find_near_duplicate_pairs(batch, max_distance)
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = find_run_starts(combined["bucket"].to_numpy()).max(
            initial=0
        )
        yield combined.slice(0, last_bucket_start)
        pending = [combined.slice(last_bucket_start)]
    yield from pending


def _find_near_duplicate_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[Edges]:
    """Pair each ``is_home`` row with later rows in its bucket and filter by Hamming distance."""
    fingerprints = batch["fingerprint"].to_numpy()
    bounds = np.append(find_run_starts(batch["bucket"].to_numpy()), len(batch))
    home_indices = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
    pair_counts = (
        bounds[np.searchsorted(bounds, home_indices, side="right")] - home_indices - 1
    )
    for start, end in spans(pair_counts, MAX_TASK_EDGES):
        src = np.repeat(fingerprints[home_indices[start:end]], pair_counts[start:end])
        dst = fingerprints[
            concat_ranges(home_indices[start:end] + 1, pair_counts[start:end])
        ]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        yield src[is_match], dst[is_match]
