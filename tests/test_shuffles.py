"""Shuffle and write behavior of loads, builds and scans. All IDs are synthetic."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, md5

from tests.building import day, events, make_df
from tests.comparing import get_query_plan, collect_sorted_rows
from tidevault.audit.run import JobRun
from tidevault.gold.star import build_dimension_rows, fact_rows, build_grain_report
from tidevault.jobs.vault import load_vault
from tidevault.operators import joins, merge
from tidevault.operators.ordered import preceding_items, scan
from tidevault.plans.insurer import (
    BOOKINGS,
    FACT_BOOKINGS,
    HUB_BOOKING,
    LINK_BOOKING,
    SAT_BOOKING,
)
from tidevault.plans.specs import CheckType, Dimension
from tidevault.quality import rules
from tidevault.sources import tables
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.streaming.anomalies import detect_booking_anomalies
from tidevault.vault import loading
from tidevault.vault.feeds import build_event_feed
from tidevault.vault.rows import vault_rows


@pytest.fixture
def feed(strained_spark):
    def make_feed(*payloads):
        defaults = {"booking_id": "B", "policy_id": "P", "event_timestamp": day(1)}
        events_df = events(
            strained_spark, BOOKINGS, *[defaults | payload for payload in payloads]
        )
        return build_event_feed(BOOKINGS, events_df)

    return make_feed


def build_fact_sources(feed):
    spark = feed.rows.sparkSession
    dim_policy_df = spark.sql("SELECT explode(array(md5('P'))) AS policy_hash_key")
    sources = {
        spec.table: vault_rows(feed, spec, day(9)) for spec in FACT_BOOKINGS.sources
    }
    materialized = {
        name: spark.createDataFrame(df.toArrow()) for name, df in sources.items()
    }
    return materialized | {"dim_policy": dim_policy_df}


def test_grain_report_does_not_union_hub_and_links(feed):
    sources = build_fact_sources(feed({}, {"policy_id": "unknown"}))
    sources[HUB_BOOKING.table] = vault_rows(
        feed({}, {"booking_id": "alone"}), HUB_BOOKING, day(9)
    )
    report_df = build_grain_report(sources, FACT_BOOKINGS)
    assert "Union" not in get_query_plan(report_df)
    assert collect_sorted_rows(report_df) == [
        ("fact_bookings", 3, 2, 1, 2, 2, True, False)
    ]


def test_stored_hash_compresses_to_about_16_bytes(spark, lakehouse):
    table = lakehouse.table(Layer.VAULT, "hashes")
    row_count = table.append(
        spark.range(0, 20_000, 1, 1).select(md5(F.hex("id")).alias("hash"))
    )
    files = Path(table.folder.location).rglob("*.parquet")
    assert 16 < sum(file.stat().st_size for file in files) / row_count < 20


@pytest.fixture
def vault(strained_spark):
    return Lakehouse.scratch(strained_spark)


@pytest.fixture
def writes(monkeypatch):
    """Capture the query plan of each table write."""
    plans, original_write = [], tables.write_counted

    def spy_write(df, *args, **kwargs):
        plans.append(get_query_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(tables, "write_counted", spy_write)
    return plans


def get_shuffle_columns(plan):
    """Return the set of input column names for each shuffle in a query plan."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_large_batch_prefilters_target_without_shuffling_it(vault, writes, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    table = vault.table(Layer.VAULT, "numbers")
    batch_df = vault.spark.range(990, 1010)
    table.append(vault.spark.range(1000))
    assert merge.insert_new(table, batch_df, ["id"], sift_by=batch_df) == (10, 0)
    assert re.findall(r"(\w+) LeftSemi", writes[-1]) == ["BroadcastHashJoin"]


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (200, 550)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", words)
    bloom_filter = joins.BloomFilter.of(spark.range(500))
    df = spark.range(5000)
    passing = collect_sorted_rows(bloom_filter.passing(df))
    failing = collect_sorted_rows(bloom_filter.failing(df))
    assert passing[:500] == collect_sorted_rows(spark.range(500))
    assert len(passing) <= most
    assert sorted(passing + failing) == collect_sorted_rows(df)


@pytest.mark.parametrize("limit", [2, 1])
def test_updates_do_not_shuffle_unchanged_rows_in_partition(
    vault, feed, writes, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    for booking_ids, amount in (("ABC", 1.0), ("AB", 2.0)):
        batch = feed(
            *[
                {"booking_id": booking_id, "amount": amount}
                for booking_id in booking_ids
            ]
        )
        counts = loading.load_table(vault, batch, SAT_BOOKING, day(9), incremental=True)
    assert counts == (0, 2)
    assert "REBALANCE" not in writes[-1]
    assert bool(get_shuffle_columns(writes[-1])) == (limit == 1)
    stored_df = vault.read(Layer.VAULT, SAT_BOOKING.table)
    assert collect_sorted_rows(stored_df.select("amount")) == [(1.0,), (2.0,), (2.0,)]


def test_initial_satellite_load_shuffles_once_without_hash_columns(vault, feed, writes):
    history = feed(
        {}, {"amount": 1.0}, {"event_timestamp": day(40)}, {"event_timestamp": None}
    )
    assert loading.load_table(vault, history, SAT_BOOKING, day(99)) == (3, 0)
    [shuffled_columns] = get_shuffle_columns(writes[-1])
    assert not shuffled_columns & {"booking_hash_key", "hash_diff"}


def test_skewed_version_is_preaggregated_before_shuffle(vault, feed, writes):
    history = feed(*[{"amount": float(i)} for i in range(40)], {"booking_id": "other"})
    loading.load_table(vault, history, SAT_BOOKING, day(9))
    assert re.findall(r"(\w+)partitioning", writes[-1]) == ["hash", "range"]
    stored_df = vault.read(Layer.VAULT, SAT_BOOKING.table)
    assert collect_sorted_rows(stored_df.select("amount")) == [(None,), (39.0,)]


@pytest.fixture
def merged(monkeypatch):
    """Capture the merge input row count of the latest load, keyed by table spec."""
    counts = {}

    def spy_vault_rows(feed, spec, *args, **kwargs):
        counts[spec] = feed.rows.count()
        return vault_rows(feed, spec, *args, **kwargs)

    monkeypatch.setattr(loading, "vault_rows", spy_vault_rows)
    return counts


def test_full_reload_merges_only_changed_history(vault, feed, merged):
    initial_events = [
        {"booking_id": booking_id, "amount": 1.0} for booking_id in "ABCDEF"
    ]
    new_events = [{"booking_id": booking_id, "amount": 2.0} for booking_id in "ABG"]
    revert_event = initial_events[1]
    loading.load_table(vault, feed(*initial_events), SAT_BOOKING, day(9))
    history = feed(*initial_events, *new_events, revert_event)
    assert loading.load_table(vault, history, SAT_BOOKING, day(9)) == (1, 1)
    assert merged[SAT_BOOKING] == 6
    stored_df = vault.read(Layer.VAULT, SAT_BOOKING.table)
    assert (
        collect_sorted_rows(stored_df.select("amount")) == [(1.0,)] * 5 + [(2.0,)] * 2
    )


def test_scan_does_not_shuffle_carry_column(strained_spark):
    df = strained_spark.range(40).select("id", (col("id") % 2).alias("key"))
    items_df = df.withColumn("items", array("id"))
    scanned_df = scan(items_df, ["key"], ["id"], before=preceding_items("items", 2))
    plan = get_query_plan(scanned_df)
    assert "_carry" in plan
    assert not any("_carry" in columns for columns in get_shuffle_columns(plan))
    assert collect_sorted_rows(scanned_df.select("id", "before"))[-1] == (39, [35, 37])


def test_anomaly_detection_does_not_shuffle_booking_history(vault, writes, tmp_path):
    amounts_by_policy = {
        "long": [10.0, 11.0, 12.0, 900.0],
        "too short": [10.0, 11.0, 900.0],
    }
    bookings = [
        {
            "booking_id": f"{policy_id} {amount}",
            "policy_id": policy_id,
            "amount": amount,
        }
        | {"transaction_type": "PREMIUM"}
        for policy_id, amounts in amounts_by_policy.items()
        for amount in amounts
    ]
    dataset = Dataset(vault.spark, str(tmp_path))
    events(vault.spark, BOOKINGS, *bookings).write.parquet(
        dataset.path(BOOKINGS.event_table)
    )
    policies_df = make_df(
        vault.spark, "policy_id string, premium_amount double", [("too short", 10.0)]
    )
    anomalies_df = detect_booking_anomalies(
        vault, dataset.event_stream(BOOKINGS), policies_df
    ).read()
    shuffled_columns = set().union(
        *[columns for plan in writes for columns in get_shuffle_columns(plan)]
    )
    assert not shuffled_columns & {"own_recent", "peer_recent"}
    assert collect_sorted_rows(anomalies_df.select("booking_id", "anomaly")) == [
        ("long 900.0", "UNUSUAL_AMOUNT"),
        ("too short 900.0", "OVER_PREMIUM"),
    ]


def test_fact_joins_on_binary_keys_and_returns_hex(strained_spark, feed):
    fact_df = fact_rows(
        build_fact_sources(feed({}, {"policy_id": "unknown"})), FACT_BOOKINGS
    )
    assert "unhex(policy_hash_key" in get_query_plan(fact_df)
    [(booking_hash, policy_hash)] = collect_sorted_rows(
        strained_spark.sql("SELECT md5('B'), md5('P')")
    )
    keys_df = fact_df.select("booking_hash_key", "policy_hash_key")
    assert collect_sorted_rows(keys_df) == [
        (booking_hash, None),
        (booking_hash, policy_hash),
    ]


def test_repeated_load_counts_all_rows_but_skips_existing_versions(vault, feed, merged):
    history = feed(
        {}, {}, {"event_timestamp": None}, {"booking_id": "C", "policy_id": None}
    )
    for _ in range(2):
        with JobRun(vault, "load") as run:
            steps = loading.merge_feeds(run, [history])
    assert [(step.records_in, step.records_inserted) for step in steps] == [(4, 0)] * 3
    assert (merged[SAT_BOOKING], merged[LINK_BOOKING]) == (0, 0)


def test_partially_loaded_vault_merges_only_missing_rows(vault, feed, merged):
    loading.load_tables(vault, [feed({})], [HUB_BOOKING, LINK_BOOKING])
    with JobRun(vault, "load") as run:
        steps = loading.merge_feeds(
            run, [feed({}, {"policy_id": "Q", "event_timestamp": day(2)})]
        )
    assert [step.records_inserted for step in steps] == [0, 2, 1]
    assert (merged[SAT_BOOKING], merged[LINK_BOOKING]) == (2, 1)


@pytest.mark.parametrize(("null_safe", "count"), [(False, 1), (True, 2)])
def test_initial_link_load_hashes_keys_after_shuffle(
    vault, feed, writes, null_safe, count
):
    link = replace(LINK_BOOKING, null_safe=null_safe)
    link_feed = feed({"booking_id": "B||P", "policy_id": None}, {}, {})
    assert loading.load_table(vault, link_feed, link, day(9)) == (count, 0)
    [shuffled_columns] = get_shuffle_columns(writes[-1])
    assert link.hash_key not in shuffled_columns
    assert collect_sorted_rows(
        vault.read(Layer.VAULT, link.table)
    ) == collect_sorted_rows(vault_rows(link_feed, link, day(9)))


def test_hub_satellite_join_shuffles_only_business_keys_from_hub(feed):
    dimension = Dimension("dim_booking", SAT_BOOKING, ("amount",))
    dimension_df = build_dimension_rows(
        build_fact_sources(feed({"amount": 1.0}, {"amount": 2.0})), dimension
    )
    assert {"booking_id"} in get_shuffle_columns(get_query_plan(dimension_df))
    assert len(get_shuffle_columns(get_query_plan(dimension_df))) == 2
    assert collect_sorted_rows(dimension_df.select("booking_id", "amount")) == [
        ("B", 2.0)
    ]


def test_initial_vault_load_shuffles_once_per_table(vault, feed, writes):
    with JobRun(vault, "load") as run:
        steps = load_vault(
            run, [feed({}, {"policy_id": "Q", "event_timestamp": day(40)})]
        )
    assert [step.records_inserted for step in steps] == [1, 2, 2]
    assert [len(get_shuffle_columns(plan)) for plan in writes] == [1, 1, 1]
    assert not [
        name
        for plan in writes
        for name in get_shuffle_columns(plan)[0]
        if "hash" in name
    ]


@pytest.mark.parametrize("as_job", [True, False])
def test_sort_partition_count_scales_with_history_size(
    vault, feed, writes, monkeypatch, as_job
):
    monkeypatch.setattr("tidevault.vault.rows.VERSIONS_PER_TASK", 2, raising=False)
    history = feed(
        *[{"event_timestamp": day(n % 7 * 20), "amount": float(n)} for n in range(10)]
    )
    if as_job:
        with JobRun(vault, "load") as run:
            loading.merge_feeds(run, [history])
    else:
        loading.load_tables(vault, [history], [SAT_BOOKING])
    assert re.findall(r"rangepartitioning\(.*, (\d+)\)", "\n".join(writes)) == ["5"]
    stored_df = vault.read(Layer.VAULT, SAT_BOOKING.table)
    assert collect_sorted_rows(stored_df.select("amount")) == [
        (float(n),) for n in range(3, 10)
    ]


@pytest.mark.parametrize(("first_id", "count"), [("C", 4), ("B||P", 3)])
def test_new_link_shuffles_arrival_order_only_if_keys_can_collide(
    vault, feed, writes, first_id, count
):
    first_event = {"booking_id": first_id, "policy_id": None}
    link_feed = feed(first_event, {}, {}, {"policy_id": ""}, {"policy_id": None})
    with JobRun(vault, "load") as run:
        steps = loading.merge_feeds(run, [link_feed], load_time=day(9), workers=1)
    assert steps[-1].records_inserted == count
    assert (get_shuffle_columns(writes[-1]) == [{"booking_id", "policy_id"}]) == (
        "|" not in first_id
    )
    stored_df = vault.read(Layer.VAULT, LINK_BOOKING.table)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        vault_rows(link_feed, LINK_BOOKING, day(9))
    )


def test_referential_integrity_check_matches_exactly_on_binary_keys(spark):
    parent_keys = ["ab", "41", "0abc", "é", "P-1"]
    orphan_keys = ["AB", "A", "abc", "c3a9", "ab ", "", None]
    dfs_by_table = {
        "hub": make_df(spark, "id string", [(key,) for key in [*parent_keys, None]]),
        "link": make_df(
            spark, "id string", [(key,) for key in parent_keys * 2 + orphan_keys]
        ),
    }
    metric_key = rules.MetricKey(
        CheckType.REFERENTIAL_INTEGRITY, "link", "id", "hub", "id"
    )
    counts_df = rules._count_orphans(
        {0: metric_key}, {name: df.coalesce(2) for name, df in dfs_by_table.items()}
    )
    assert "unhex(" in get_query_plan(counts_df)
    assert collect_sorted_rows(
        counts_df.select("row_count", "null_count", "violations")
    ) == [(17, 1, 7)]
