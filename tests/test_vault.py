"""Vault loads and gold table builds, tested on small sets of hand-written events."""

import hashlib
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.building import day, events
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tidevault.audit.run import JobRun
from tidevault.gold.building import rebuild_table
from tidevault.gold.star import fact_rows, build_grain_report
from tidevault.operators.merge import compute_changes
from tidevault.plans import insurer
from tidevault.plans.insurer import (
    DIM_POLICY,
    HUB_POLICY,
    LINK_POLICY,
    POLICIES,
    SAT_POLICY,
)
from tidevault.plans.specs import DimensionKey, Link, Reference
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Layer
from tidevault.vault.feeds import build_event_feed
from tidevault.vault.loading import (
    SHARED_LINK_KEY,
    load_table,
    load_tables,
    merge_feeds,
)
from tidevault.vault.rows import VERSION, satellite_rows, vault_rows


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def feed(spark):
    def make_feed(*payloads):
        defaults = {"policy_id": "P", "event_timestamp": day(1)}
        return build_event_feed(
            POLICIES,
            events(spark, POLICIES, *[defaults | payload for payload in payloads]),
        )

    return make_feed


def read_policy_statuses(lakehouse):
    return collect_sorted_rows(
        lakehouse.read(Layer.VAULT, SAT_POLICY.table).select("load_date", "status")
    )


def test_existing_hub_and_link_rows_keep_original_load_date(lakehouse, feed):
    for spec in (HUB_POLICY, LINK_POLICY):
        assert load_table(lakehouse, feed({}), spec, day(10)) == (1, 0)
        assert load_table(lakehouse, feed({}, {"policy_id": "p"}), spec, day(20)) == (
            1,
            0,
        )
        stored_df = lakehouse.read(Layer.VAULT, spec.table).select(
            "load_date", "policy_hash_key"
        )
        assert collect_sorted_rows(stored_df) == [
            (day(10), md5("P")),
            (day(20), md5("p")),
        ]


def test_load_is_idempotent_with_null_ids_and_timestamps(lakehouse, feed):
    def run_load():
        with JobRun(lakehouse, "load") as run:
            steps = merge_feeds(
                run, [feed({}, {"event_timestamp": None}, {"policy_id": None})]
            )
        tables = lakehouse.tables(Layer.VAULT) | lakehouse.tables(Layer.QUARANTINE)
        counts = [
            (step.records_in, step.records_rejected, step.records_inserted)
            for step in steps
        ]
        return counts, {name: table.snapshot() for name, table in tables.items()}

    counts, snapshots = run_load()
    assert counts == [(3, 1, 1), (3, 1, 2), (3, 1, 1)]
    assert run_load() == ([(3, 1, 0)] * 3, snapshots)
    assert lakehouse.read(Layer.QUARANTINE, "policy_without_key").count() == 1


def test_gold_applies_corrections_and_ignores_late_events(lakehouse, feed):
    other_policies = [{"policy_id": f"Q{i}"} for i in range(9)]
    load_tables(
        lakehouse, [feed({"status": "first"}, *other_policies)], DIM_POLICY.sources
    )
    late_event = {"status": "late", "event_timestamp": day(0), "kafka_offset": 30}
    for correction in (
        {"status": "wrong", "kafka_offset": 20},
        {"status": "right", "kafka_offset": 21},
    ):
        load_tables(lakehouse, [feed(correction, late_event)], DIM_POLICY.sources)
    rebuild_table(lakehouse, DIM_POLICY)
    dimension_df = lakehouse.read(Layer.GOLD, DIM_POLICY.table).filter(
        "policy_id = 'P'"
    )
    assert collect_sorted_rows(dimension_df.select("status", "load_date")) == [
        ("right", day(1))
    ]
    assert (day(0), "late") in read_policy_statuses(lakehouse)


def test_satellite_keeps_latest_offset_value_for_out_of_order_batches(lakehouse, feed):
    batches = [
        feed({"status": "AB"[offset % 2], "kafka_offset": offset})
        for offset in (0, 2, 1)
    ]
    counts = [
        load_table(lakehouse, batch, SAT_POLICY, day(9), incremental=True)
        for batch in batches
    ]
    assert counts == [(1, 0), (0, 0), (0, 0)]
    assert read_policy_statuses(lakehouse) == [(day(1), "A")]


def test_small_batch_adds_one_file_per_table(lakehouse, feed):
    for start in (0, 50):
        batch = feed(*[{"policy_id": f"P{i}"} for i in range(start, start + 50)])
        load_tables(lakehouse, [batch], POLICIES.entity.tables, incremental=True)
    tables = lakehouse.tables(Layer.VAULT).values()
    assert [len(table.read().inputFiles()) for table in tables] == [2, 2, 2]


@pytest.mark.parametrize(
    ("options", "resent", "updated"),
    [
        ({}, {"event_id": "other"}, 1),
        ({"hashed": DIM_POLICY.attributes}, {"event_id": "other"}, 0),
        ({}, {"start_date": None, "end_date": date(2024, 5, 1)}, 0),
        ({"null_safe": True}, {"start_date": None, "end_date": date(2024, 5, 1)}, 1),
    ],
)
def test_satellite_spec_controls_change_detection(
    lakehouse, feed, options, resent, updated
):
    spec = replace(SAT_POLICY, **options)
    original = {"start_date": date(2024, 5, 1)}
    load_table(lakehouse, feed(original), spec, day(9))
    assert load_table(lakehouse, feed(original, original | resent), spec, day(9)) == (
        0,
        updated,
    )


def test_incremental_load_does_not_read_or_rewrite_other_month_partitions(
    lakehouse, feed
):
    lakehouse = replace(lakehouse, in_catalog=False)
    history = feed(
        {"status": "wrong"}, {"event_timestamp": day(40)}, {"event_timestamp": None}
    )
    load_table(lakehouse, history, SAT_POLICY, day(99))
    table = lakehouse.table(Layer.VAULT, SAT_POLICY.table)
    other_folders = table.snapshot().folders_of(["202402", "undated"])
    assert len(other_folders) == 2
    for folder in other_folders:
        for file in Path(table.folder.path(folder)).glob("*.parquet"):
            # Corrupt the file so that the merge fails if it reads this partition.
            file.write_bytes(b"no longer Parquet")
    batch = feed({"status": "right", "kafka_offset": 9}, {"event_timestamp": day(2)})
    assert load_table(lakehouse, batch, SAT_POLICY, day(99), incremental=True) == (1, 1)
    assert table.snapshot().folders_of(["202402", "undated"]) == other_folders
    assert collect_sorted_rows(table.read(partitions=["202401"]).select("status")) == [
        (None,),
        ("right",),
    ]


def test_partially_failed_load_is_audited_and_completed_by_rerun(lakehouse, feed):
    valid_feed = feed({"status": "A"}, {"policy_id": "Q", "status": "B"})
    failing_col = when(col("policy_id") == "Q", raise_error("made-up fault")).otherwise(
        "A"
    )
    # Leave this run open to simulate a killed process.
    failed_run = JobRun(lakehouse, "load")
    with pytest.raises(Exception, match="made-up fault"):
        failing_feed = replace(
            valid_feed,
            rows=valid_feed.rows.repartition(2).withColumn("status", failing_col),
        )
        merge_feeds(failed_run, [failing_feed], workers=1)
    with JobRun(lakehouse, "load") as rerun:
        merge_feeds(rerun, [valid_feed])

    def get_insert_counts(run):
        return dict(
            collect_sorted_rows(run.run_records().select("entity", "records_inserted"))
        )

    assert get_insert_counts(failed_run) == {
        HUB_POLICY.table: 2,
        SAT_POLICY.table: None,
    }
    assert get_insert_counts(rerun) == {
        HUB_POLICY.table: 0,
        SAT_POLICY.table: 2,
        LINK_POLICY.table: 2,
    }
    assert read_policy_statuses(lakehouse) == [(day(1), "A"), (day(1), "B")]


@pytest.mark.parametrize("step", [1, -1])
def test_pairs_with_colliding_link_hash_stay_distinct_across_batches(
    spark, lakehouse, feed, step
):
    fact = insurer.FACT_CLAIMS
    load_tables(lakehouse, [feed({"policy_id": "b"})], DIM_POLICY.sources)
    for key_pair in [{"claim_id": "a||b"}, {"claim_id": "a", "policy_id": "b"}][::step]:
        batch = build_event_feed(
            insurer.CLAIMS, events(spark, insurer.CLAIMS, key_pair)
        )
        load_tables(lakehouse, [batch], fact.sources, incremental=True)
    for spec in (DIM_POLICY, fact):
        rebuild_table(lakehouse, spec)
    assert lakehouse.read(Layer.VAULT, insurer.LINK_CLAIM.table).count() == 1
    keys_df = lakehouse.read(Layer.GOLD, fact.table).select(
        "claim_id", "policy_hash_key"
    )
    assert collect_sorted_rows(keys_df) == [("a", md5("b")), ("a||b", None)]


def with_link_per_dimension(fact):
    links = {dim: Link(HUB_POLICY, (Reference(dim.hub),)) for dim in fact.dimensions}
    return replace(
        fact, keys=tuple(DimensionKey(link, dim) for dim, link in links.items())
    )


@pytest.mark.parametrize(
    ("fact", "parties"),
    [
        (insurer.FACT_POLICIES, ["CA", "C-", "DA", "D-"]),
        (
            with_link_per_dimension(insurer.FACT_POLICIES_PER_LINK),
            ["CA", "C-", "DA", "D-"],
        ),
        (insurer.FACT_POLICIES_PER_LINK, ["CA", "D-"]),
        (insurer.FACT_POLICIES_CURRENT, ["CA"]),
    ],
)
def test_fact_grains_for_policy_reassigned_and_reverted(spark, feed, fact, parties):
    assignments = [
        {"customer_id": customer, "agent_id": agent, "event_timestamp": day(day_offset)}
        for day_offset, (customer, agent) in enumerate(["CA", "DB", "CA"])
    ]
    tables = {
        spec.table: vault_rows(feed(*assignments), spec, day(9))
        for spec in fact.sources
    } | {
        "dim_customer": spark.sql(
            "SELECT explode(array(md5('C'), md5('D'))) AS customer_hash_key"
        ),
        "dim_agent": spark.sql("SELECT md5('A') AS agent_hash_key"),
    }
    expected = [
        tuple(None if key == "-" else md5(key) for key in pair) for pair in parties
    ]
    keys_df = fact_rows(tables, fact).select("customer_hash_key", "agent_hash_key")
    assert_same_rows(keys_df, expected)
    report_df = build_grain_report(tables, fact).select(
        "fact_rows", "unresolved_rows", "grain_ok"
    )
    assert collect_sorted_rows(report_df) == [
        (len(parties), "".join(parties).count("-"), len(parties) == 1)
    ]


@pytest.mark.parametrize(("claim_id", "searches"), [("a", 0), ("a||b", 1)])
def test_collision_check_runs_only_when_id_contains_pipe(
    spark, lakehouse, monkeypatch, claim_id, searches
):
    events_df = events(spark, insurer.CLAIMS, {"claim_id": claim_id})
    count_calls = []
    original_count = type(events_df).count

    def spy_count(df):
        count_calls.append(df.columns)
        return original_count(df)

    monkeypatch.setattr(type(events_df), "count", spy_count)
    with JobRun(lakehouse, "load") as run:
        merge_feeds(run, [build_event_feed(insurer.CLAIMS, events_df)])
    [link] = insurer.CLAIMS.entity.links
    assert count_calls.count([SHARED_LINK_KEY]) == searches
    assert lakehouse.table(Layer.QUARANTINE, link.collisions).exists() == bool(searches)


def test_hub_reads_only_business_key_column(spark, sample_dir):
    feed = build_event_feed(POLICIES, Dataset(spark, sample_dir).events(POLICIES))
    plan = get_query_plan(vault_rows(feed, HUB_POLICY, day(0)))
    assert "ReadSchema: struct<policy_id:string>" in plan
    assert "PushedFilters: [IsNotNull(policy_id)]" in plan


def test_satellite_merge_shuffles_each_side_once(strained_spark, sample_dir, tmp_path):
    feed = build_event_feed(
        POLICIES, Dataset(strained_spark, sample_dir).events(POLICIES)
    )
    incoming_df = satellite_rows(feed, SAT_POLICY)
    stored_df = strained_spark.read.schema(incoming_df.schema).parquet(str(tmp_path))
    merge_keys = [HUB_POLICY.hash_key, VERSION]
    changes_df = compute_changes(
        stored_df,
        incoming_df,
        merge_keys,
        lambda old, new: old.hash_diff != new.hash_diff,
    )
    plan = get_query_plan(changes_df.select(incoming_df.columns))
    assert plan.count("hashpartitioning") == 2
    assert (
        "ReadSchema: struct<policy_hash_key:string,hash_diff:string,_version:" in plan
    )
