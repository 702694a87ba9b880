"""Table storage and merges: read consistency during, after and between writes."""

import pytest
from pyspark.sql.functions import col, raise_error, substring, when

from tests.building import make_df
from tests.comparing import get_query_plan, collect_sorted_rows
from tidevault.concurrency import run_in_parallel
from tidevault.jobs.maintenance import compact
from tidevault.operators import joins, merge
from tidevault.sources import tables
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.tables import MicroBatch


@pytest.fixture
def table(lakehouse):
    return lakehouse.table(Layer.VAULT, "numbers")


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(
        spark, "key string, value int", list(values.items())
    )


def is_greater(stored, incoming):
    return incoming["value"] > stored["value"]


def upsert(table, batch, sift_by=None):
    """Upsert a batch, keeping the maximum value per key and partitioning by its first letter."""
    options = {
        "partition": substring("key", 1, 1),
        "replace_if": is_greater,
        "sift_by": sift_by,
    }
    return merge.upsert(table, batch, ["key"], **options)


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(a=1))
    snapshot_df = table.read()
    table.replace(rows(b=2))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("b", 2)]


@pytest.mark.parametrize("write", [tables.Table.append, tables.Table.replace])
def test_failed_write_commits_no_rows(table, rows, write):
    table.append(rows(a=1))
    value = when(col("key") == "c", raise_error("made-up fault")).otherwise(
        col("value")
    )
    with pytest.raises(Exception, match="made-up fault"):
        write(table, rows(b=2, c=3).repartition(2).withColumn("value", value))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_write_from_stale_snapshot_is_rejected(table, rows):
    table.append(rows(a=1))
    stale_snapshot = table.snapshot()
    table.append(rows(b=2))
    with pytest.raises(tables.ConcurrentWriteError):
        table.write(stale_snapshot, rows(b=3))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert len(table.unused_folders()) == 1


def test_concurrent_audit_writes_are_all_persisted(spark, lakehouse, rows):
    def add_record(value):
        lakehouse.audit_log("numbers").add(rows(a=value))

    run_in_parallel(spark, add_record, range(8))
    expected = [("a", value) for value in range(8)]
    assert collect_sorted_rows(lakehouse.read(Layer.AUDIT, "numbers")) == expected
    assert collect_sorted_rows(spark.table("acme_test_audit.numbers")) == expected


def test_schema_mismatch_is_rejected(table, rows):
    table.append(rows(a=1))
    mismatched_df = rows(a=2).withColumn("value", col("value").cast("long"))
    with pytest.raises(tables.SchemaMismatchError, match="value"):
        table.append(mismatched_df)
    with pytest.raises(tables.SchemaMismatchError, match="value"):
        upsert(table, mismatched_df)


def test_create_if_missing_preserves_existing_table(table, rows):
    with pytest.raises(tables.MissingTableError):
        table.read()
    table.append(rows(a=1))
    table.create_if_missing(rows().drop("value").schema)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize("sifted", [False, True])
def test_merges_report_change_counts_and_are_idempotent(table, rows, sifted):
    def get_filter_keys(batch):
        return batch.select("key") if sifted else None

    def insert_batch(batch):
        return merge.insert_new(table, batch, ["key"], sift_by=get_filter_keys(batch))

    def upsert_batch(batch):
        return upsert(table, batch, get_filter_keys(batch))

    assert insert_batch(rows(a=5, b=5, c=5, d=5)) == (4, 0)
    assert insert_batch(rows(a=9, e=5)) == (1, 0)
    assert upsert_batch(rows(a=6, b=4, f=5)) == (1, 1)
    assert upsert_batch(rows(a=7)) == (0, 1)
    snapshot_before_replay = table.snapshot()
    assert upsert_batch(rows(a=6, b=4, f=5)) == insert_batch(rows(a=9, e=5)) == (0, 0)
    assert table.snapshot() == snapshot_before_replay
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        rows(a=7, b=5, c=5, d=5, e=5, f=5)
    )


def test_key_count_changes_filter_strategy_but_not_result(strained_spark, monkeypatch):
    stored_df = make_df(strained_spark, "key string", [("a",), ("b",), ("c",)])
    keys_df = make_df(strained_spark, "key string", [("a",), ("b",)] * 5)
    for limit in (2, 1):
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
        filtered_df = joins.filter_by_keys(stored_df, keys_df)
        assert ("Broadcast" in get_query_plan(filtered_df)) == (limit == 2)
        assert collect_sorted_rows(filtered_df) == [("a",), ("b",)]


def test_upsert_rewrites_only_partitions_with_updates(table, rows):
    upsert(table, rows(a1=1, a2=1, b1=1, c1=1))
    before = table.snapshot().folders
    assert upsert(table, rows(a1=2, b2=2, c1=0)) == (1, 1)
    after = table.snapshot().folders
    assert (after["b"][:-1], after["c"]) == (before["b"], before["c"])
    assert table.unused_folders() == [table.folder.path(*before["a"])]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        rows(a1=2, a2=1, b1=1, b2=2, c1=1)
    )


def test_compaction_preserves_rows(spark, lakehouse, table, rows):
    change_log = lakehouse.change_log("numbers")
    change_log.create_if_missing(rows().schema, ["key"])
    for i in range(3):
        upsert(table, rows(**{f"a{i}": i, f"{'bcd'[i]}": i}))
        change_log.append(rows(**{"same": i, f"new{i}": i}))
    expected = collect_sorted_rows(rows(same=2, new0=0, new1=1, new2=2))
    assert (
        collect_sorted_rows(change_log.read())
        == collect_sorted_rows(spark.table("acme_test_live.numbers"))
        == expected
    )
    for target in (table, change_log):
        before = collect_sorted_rows(target.read())
        compact(target, min_folders=2)
        assert {len(folders) for folders in target.snapshot().folders.values()} == {1}
        assert collect_sorted_rows(target.read()) == before
    change_log.append(rows(same=3))
    assert collect_sorted_rows(change_log.read_keys(rows(same=0))) == [("same", 3)]


def test_table_tracks_committed_batches_per_stream(table, rows):
    table.replace(rows(a=1), MicroBatch("one", 3))
    table.append(rows(), MicroBatch("other", 0))
    assert table.append(rows(b=2), MicroBatch("one", 3)) == 0
    batches = [MicroBatch("one", 3), MicroBatch("other", 0), MicroBatch("other", 1)]
    assert [table.includes(batch) for batch in batches] == [True, True, False]


def test_catalog_view_reflects_every_write(spark, table, rows):
    def query_view():
        return collect_sorted_rows(
            spark.newSession().sql("SELECT key, value FROM acme_test_rdv.numbers")
        )

    table.create_if_missing(rows().schema)
    assert (table.name, query_view()) == ("acme.rdv.numbers", [])
    upsert(table, rows(a=1, b=1))
    upsert(table, rows(a=2, c=2))
    assert query_view() == [("a", 2), ("b", 1), ("c", 2)]
    table.replace(rows(d=3))
    assert query_view() == [("d", 3)]


def test_tables_work_on_non_local_hadoop_file_system(spark, rows, tmp_path):
    mount_config_key = "fs.viewfs.mounttable.remote.link./lake"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        mount_config_key, tmp_path.as_uri()
    )
    remote_lakehouse = Lakehouse(spark, "acme", "remote", "viewfs://remote/lake")
    for value in (1, 2):
        upsert(remote_lakehouse.table(Layer.VAULT, "numbers"), rows(a=value))
        remote_lakehouse.audit_log("numbers").add(rows(a=value), made_here=value == 1)
    assert collect_sorted_rows(spark.table("acme_remote_rdv.numbers")) == [("a", 2)]
    assert collect_sorted_rows(spark.table("acme_remote_audit.numbers")) == [
        ("a", 1),
        ("a", 2),
    ]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_name_validation_prevents_path_traversal(spark, lakehouse, name):
    with pytest.raises(ValueError, match="not a valid"):
        Lakehouse(spark, name, "test", lakehouse.base_location)
    with pytest.raises(ValueError, match="not a valid"):
        lakehouse.table(Layer.GOLD, name)
