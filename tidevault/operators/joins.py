"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tidevault.operators.frames import union_all, with_column_once
from tidevault.operators.ordered import last_non_null, scan
from tidevault.operators.skew import HotKeys

MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast fixed-width keys if ``count`` is within the limit; larger sets are shuffled."""
    return broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only if both sides of the join come directly from a
    shuffle. A lookup table just grouped by the join key would reuse its partitioning, leaving the
    hot key in one task. Adding the key's hash to the join keys forces a new shuffle on both sides,
    and lets the sort compare numbers instead of ids with long common prefixes.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    digest = xxhash64(
        *[col(key).try_cast(lookup_df.schema[key].dataType) for key in join_keys]
    )
    joined_df = rows.withColumn("_digest", digest).join(
        lookup_df.withColumn("_digest", digest), ["_digest", *join_keys], how
    )
    lookup_columns = [
        name for name in joined_df.columns if name not in {"_digest", *rows.columns}
    ]
    return joined_df.select(*rows.columns, *lookup_columns)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on a 64-bit hash of the key columns.

    ``rows`` is not shuffled unless there are too many distinct keys to broadcast.
    """
    digest = xxhash64(*keys.columns)
    digests_df = keys.select(digest.alias("_wanted")).distinct()
    digests_df = broadcast_if_small(digests_df, digests_df.count())
    return rows.join(digests_df, digest == col("_wanted"), "left_semi")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that stays small enough to broadcast for any number of keys.

    There are no false negatives. The false positive rate grows with the number of keys, so an
    exact join must follow. Rows with the same key always get the same result.

    Attributes:
        digest: expression for the 64-bit hash of a row's key.
        words: the filter's bit array, stored as one 64-bit word per row.
    """

    digest: Column
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        digest = xxhash64(*keys.columns)
        return cls.of_digests(keys.select(digest), digest)

    @classmethod
    def of_digests(cls, digests_df: DataFrame, digest: Column) -> Self:
        """Build a filter from key hashes precomputed with the ``digest`` expression."""
        word_index, mask = cls._place(col("digest"))
        by_word = digests_df.toDF("digest").groupBy(word_index.alias("_word"))
        return cls(digest, by_word.agg(bit_or(mask).alias("_bits")))

    def passing(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place(col("_sifted"))
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        hashed_df = with_column_once(rows, "_sifted", self.digest)
        return hashed_df.join(broadcast(self.words), might_contain, how).drop("_sifted")

    @staticmethod
    def _place(digest: Column) -> tuple[Column, Column]:
        def bit_mask(offset: int) -> Column:
            bit_index = shiftright(digest, offset).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("long"), bit_index)

        return pmod(digest, MAX_BROADCAST_KEYS), bit_mask(46).bitwiseOR(
            bit_mask(52)
        ).bitwiseOR(bit_mask(58))


def anti_join(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return the rows with no match in ``keys``, shuffling only potential matches.

    ``count`` is the number of keys.
    """
    if count <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), keys.columns, "left_anti")
    bloom_filter = BloomFilter.of(keys)
    false_positives_df = bloom_filter.passing(rows).join(
        keys, keys.columns, "left_anti"
    )
    return false_positives_df.unionByName(bloom_filter.failing(rows))


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    child_id: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Left join each parent to all of its children, dropping the ``child_id`` column.

    Spark cannot split a skewed partition on the nullable side of an outer join, so ``hot_keys`` are
    salted: children get a salt from their id, and parents are replicated for every salt value.
    """
    if not hot_keys:
        return parents.join(children.drop(child_id), on, "left")
    num_partitions = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(hot_keys.is_hot, num_partitions).otherwise(1)
    salted_parents = parents.withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    )
    salted_children = children.withColumns(
        {"_share": pmod(F.hash(child_id), num_salts), "_met": lit(True)}
    )
    # An explicit partition count prevents coalescing, as a small input may fan out to many rows.
    return (
        salted_parents.repartition(num_partitions, on, "_share")
        .join(
            salted_children.drop(child_id).repartition(num_partitions, on, "_share"),
            [on, "_share"],
            "left",
        )
        .filter(col("_met") | ~hot_keys.is_hot)
        .drop("_share", "_met")
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, *, on: str, at: str, since: str, row_id: str
) -> DataFrame:
    """Join each row to the version of its key that was effective at the row's timestamp.

    The match is the latest version with ``since <= at``. The version columns are null if there is
    no match, or if the key or timestamp is null. Versions must be unique per key and ``since``.
    Both sides are unioned into one timeline and forward-filled, so a row is never paired with any
    other version. ``row_id`` lets rows with the same key and timestamp be spread across tasks.
    """
    version_columns = [name for name in versions.columns if name != on]
    timeline_df = union_all(
        [
            versions.filter(isnotnull(on) & isnotnull(since)).select(
                on,
                col(since).alias("_time"),
                lit(False).alias("_is_row"),
                struct(*version_columns).alias("_version"),
            ),
            rows.select("*", col(at).alias("_time"), lit(True).alias("_is_row")),
        ]
    )
    filled_df = scan(
        timeline_df,
        [on],
        ["_time", "_is_row", row_id],
        _in_force=last_non_null("_version"),
    )
    return filled_df.filter("_is_row").select(*rows.columns, "_in_force.*")
