"""Test the skew-safe operators against built-in windows and joins and pure Python equivalents."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tidevault.operators import joins, ordered, skew
from tidevault.operators.picks import first_per_key, last_per_key
from tidevault.operators.skew import SLICE_ROWS_SETTING, HotKeys
from tidevault.operators.statistics import (
    exact_median,
    heavy_hitters,
    nested_distinct_counts,
)

ROW_SCHEMA = "id int, key string, time int, value bigint"


def generate_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate rows with about a third on one key, tied times, and nulls in key, time and value."""
    rng = random.Random(seed)
    keys = ["hot"] * 40 + [None] * 15 + [f"k{i}" for i in range(65)]
    times = [None, *range(20)]
    values = [None, None, *range(-3, 6)]
    return [
        (n, rng.choice(keys), rng.choice(times), rng.choice(values))
        for n in range(count)
    ]


@pytest.fixture(params=["whole groups", "tiny slices", "thinned sample"])
def session(request, spark, strained_spark, monkeypatch):
    if request.param == "thinned sample":
        monkeypatch.setattr(skew, "MAX_SAMPLE_ROWS", 60)
    return spark if request.param == "whole groups" else strained_spark


@pytest.fixture
def wide_session(spark):
    """Return a session with partition coalescing disabled so tests can inspect row distribution."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "200")
    return session


def make_hot_key_df(session):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return session.range(60_000, numPartitions=12).withColumn("key", key)


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_scan_matches_builtin_window_functions(session, strained_spark):
    df = make_df(session, ROW_SCHEMA, generate_skewed_rows(300, seed=1))
    assert bool(HotKeys.find(df, ["key"], ["time", "id"])) == (
        session is strained_spark
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expr_pairs = {
        "count": (ordered.running_count(), F.count("*").over(window)),
        "sum": (ordered.running_sum("value"), F.sum(zeroifnull("value")).over(window)),
        "max": (ordered.running_max("value"), F.max("value").over(window)),
        "max_before": (
            ordered.running_max("value", inclusive=False),
            F.max("value").over(preceding_window),
        ),
        "total": (
            ordered.group_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "known": (ordered.last_non_null("value"), last("value", True).over(window)),
        "previous": (ordered.previous("value"), lag("value").over(window)),
        "following": (ordered.following("value"), lead("value").over(window)),
    }
    scan_exprs, window_exprs = (
        {name: pair[i] for name, pair in expr_pairs.items()} for i in (0, 1)
    )
    assert_same_rows(
        ordered.scan(df, ["key"], ["time", "id"], **scan_exprs),
        df.withColumns(window_exprs),
    )


def test_scan_distributes_hot_key_across_partitions(wide_session):
    scanned_df = ordered.scan(
        make_hot_key_df(wide_session), ["key"], ["id"], n=ordered.running_count()
    )
    assert get_max_partition_share(scanned_df) < 0.15


def test_lookup_join_allows_aqe_to_split_skewed_partition(wide_session):
    wide_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    wide_session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    wide_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = make_hot_key_df(wide_session)
    counts_df = df.groupBy("key").count()
    assert get_max_partition_share(df.join(counts_df, "key", "left")) > 0.33
    assert get_max_partition_share(joins.lookup_join(df, counts_df, "key")) < 0.15


def test_left_join_children_distributes_hot_key_across_partitions(wide_session):
    children_df = make_hot_key_df(wide_session)
    parents_df = wide_session.range(6_000).toDF("key")
    joined_df = joins.left_join_children(
        parents_df, children_df, "key", "id", HotKeys.find(children_df, ["key"])
    )
    assert get_max_partition_share(joined_df) < 0.2
    assert_same_rows(joined_df, parents_df.join(children_df.drop("id"), "key", "left"))


def test_keys_are_broadcast_only_up_to_threshold(wide_session):
    df = wide_session.range(9)
    keys_df = wide_session.range(3)
    for key_count, is_broadcast in (joins.MAX_BROADCAST_KEYS, True), (10**9, False):
        plan = get_query_plan(
            joins.lookup_join(
                df, joins.broadcast_if_small(keys_df, key_count), "id", "left_anti"
            )
        )
        assert ("Broadcast" in plan) == is_broadcast


def test_as_of_join_returns_effective_version(session):
    rows = generate_skewed_rows(200, seed=2)
    versions = {
        (key, time): value for _, key, time, value in generate_skewed_rows(120, seed=3)
    }

    def get_effective_version(key, time):
        start_times = [
            since
            for version_key, since in versions
            if key and version_key == key and since is not None
        ]
        since = max(
            (start for start in start_times if time is not None and start <= time),
            default=None,
        )
        return (None, None) if since is None else (since, versions[key, since])

    version_rows = [(*version, state) for version, state in versions.items()]
    joined_df = joins.as_of_join(
        make_df(session, ROW_SCHEMA, rows),
        make_df(session, "key string, since int, state bigint", version_rows),
        on="key",
        at="time",
        since="since",
        row_id="id",
    )
    assert_same_rows(
        joined_df, [(*row, *get_effective_version(row[1], row[2])) for row in rows]
    )


def test_first_and_last_per_key_rank_nulls_lowest_and_limit_rows_before_shuffle(spark):
    df = make_df(
        spark, "key string, time int", [("a", 1), ("a", None), (None, 2), (None, 3)]
    )
    assert_same_rows(first_per_key(df, ["key"], ["time"]), [("a", None), (None, 2)])
    assert_same_rows(last_per_key(df, ["key"], ["time"]), [("a", 1), (None, 3)])
    assert "row_number(), 1, Partial" in get_query_plan(
        last_per_key(df, ["key"], ["time"])
    )


def test_medians_are_exact(session):
    rows = generate_skewed_rows(300, seed=4)
    values_by_key = defaultdict(list)
    for _, key, _, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        exact_median(make_df(session, ROW_SCHEMA, rows), ["key"], "value"), expected
    )


def test_nested_distinct_counts_are_exact(session):
    rows = generate_skewed_rows(400, seed=5)
    counts_df = nested_distinct_counts(
        make_df(session, ROW_SCHEMA, rows),
        [],
        by_key=["key"],
        by_time=["time"],
        by_value=["value"],
    )
    expected_counts = [len({row[1:end] for row in rows}) for end in (2, 3, 4)]
    assert collect_sorted_rows(counts_df) == [(len(rows), *expected_counts)]


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 3 == 0, -1).when(row_id % 50 == 1, -2).otherwise(row_id)
    df = spark.range(150_000, numPartitions=6).withColumn("value", value)
    actual = dict(heavy_hitters(df, [], "value", 0.01).drop("total_rows").collect())
    assert actual == {
        -1: pytest.approx(50_000, abs=750),
        -2: pytest.approx(2_000, abs=750),
    }
