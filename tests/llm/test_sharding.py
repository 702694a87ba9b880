"""Test that shards contain every row exactly once, in a reproducible, uniformly random order."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tidevault.llm.sharding import write_shards


@pytest.fixture
def sharded(tmp_path_factory):
    return lambda df, *args, **options: write_shards(
        df, str(tmp_path_factory.mktemp("shards") / "new"), *args, **options
    )


def get_shard_sizes(shards) -> list[int]:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(shards.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return list(map(len, slots_by_shard.values()))


def test_shuffle_order_is_uniform_and_depends_only_on_seed(spark, sharded):
    def get_shuffled_ids(df, seed):
        shards = sharded(df, 7, seed=seed, bucket_bytes=4_000)
        assert get_shard_sizes(shards) == [429] * 4 + [428] * 3
        return [
            row[2] for row in collect_sorted_rows(shards.select("shard", "slot", "id"))
        ]

    baseline = get_shuffled_ids(spark.range(3_000, numPartitions=1), 1)
    assert sorted(baseline) == list(range(3_000))
    assert get_shuffled_ids(spark.range(3_000).repartition(5), 1) == baseline
    other_orders = (
        np.arange(3_000),
        np.roll(baseline, 1),
        get_shuffled_ids(spark.range(3_000), 2),
    )
    assert all(abs(np.corrcoef(baseline, order)[0, 1]) < 0.06 for order in other_orders)


def test_edge_case_rows_and_columns_round_trip(spark, sharded):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (1, "twice"), (1, "twice")]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    docs = docs.withColumn("tags", create_map(lit("a"), lit(1)))
    shards = sharded(docs.withColumn("shard", lit("old")), 24, bucket_bytes=3_000)
    assert get_shard_sizes(shards) == [1] * len(rows)
    assert_same_rows(shards.drop("shard", "slot"), docs)


def test_duplicate_rows_are_distributed_across_all_buckets(spark, sharded):
    df = spark.range(3_000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    shards = sharded(df, 6, bucket_bytes=3_000)
    assert get_shard_sizes(shards) == [500] * 6
    assert_same_rows(shards.select("id"), df)
    duplicate_counts = collect_sorted_rows(
        shards.filter("id IS NULL").groupBy("shard").count()
    )
    assert all(120 < count < 215 for _, count in duplicate_counts)


def test_empty_input_produces_no_shards(spark, sharded):
    shards = sharded(make_df(spark, DOCUMENT_SCHEMA, []), 3)
    assert (shards.columns, shards.count()) == (["doc_id", "text", "slot", "shard"], 0)
