"""Tests that streaming results are independent of batch boundaries, input order and crashes."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import day, events
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tidevault.definitions import load_sql_definition
from tidevault.plans.insurer import BOOKINGS, CLAIMS, DIM_POLICY, POLICIES
from tidevault.query import discover_queries
from tidevault.session import STATE_STORE_SETTINGS
from tidevault.sources.datasets import Dataset
from tidevault.sources.files import Folder
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.streaming.bursts import maintain_bursts
from tidevault.streaming.dedup import deduplicate_events
from tidevault.streaming.dimensions import maintain_dimension
from tidevault.streaming.monitor import monitor_quality
from tidevault.streaming.payouts import maintain_payout_matches
from tidevault.streaming.queries import stream_booking_anomalies
from tidevault.streaming.totals import INVALID_AMOUNTS_TABLE, maintain_daily_totals

STREAMS = {
    name: query
    for name, query in discover_queries("streaming").items()
    if load_sql_definition(query)
}
TABLES = ("booking_events", "broker_messages", "claim_events", "policy_events")


class CrashRecoveryHarness:
    """Runs a query after each input batch, reusing one lakehouse per query.

    From the second batch on, injects one crash right after the stream's first write to each table.
    """

    def __init__(self, spark, monkeypatch, folders):
        self._spark, self._folders = spark, folders
        self._running = threading.local()
        self._crashed_tables = {}
        original_publish = Folder.publish_text

        def publish_then_crash(folder, name, text):
            original_publish(folder, name, text)
            root, layer, _ = folder.location.rsplit("/", 2)
            crashed = self._crashed_tables.get(root)
            if (
                crashed is not None
                and layer != Layer.AUDIT
                and folder.location not in crashed
            ):
                crashed.add(folder.location)
                raise ConnectionError("made-up crash")

        monkeypatch.setattr(Folder, "publish_text", publish_then_crash)
        monkeypatch.setattr(Lakehouse, "scratch", lambda _: self._running.lakehouse)

    def run(self, query, batches):
        folder = self._folders.mktemp("deliveries")
        lakehouse = self._running.lakehouse = Lakehouse(
            self._spark, "acme", "test", str(folder)
        )
        for batch_id, tables in enumerate(batches):
            for name, rows in tables.items():
                (folder / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(rows, folder / f"{name}.parquet" / f"{batch_id}.parquet")
            result = self._restarting(query, folder)
            self._crashed_tables.setdefault(lakehouse.root, set())
        assert self._crashed_tables[lakehouse.root]
        return result

    def _restarting(self, query, folder):
        try:
            return query(self._spark, str(folder))
        except StreamingQueryException as error:
            if "made-up crash" not in str(error):
                raise
        return self._restarting(query, folder)


@pytest.fixture(scope="module")
def ordeal(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield CrashRecoveryHarness(spark, monkeypatch, tmp_path_factory)


@pytest.fixture(scope="module")
def results(ordeal, run_ahead, awkward_dir):
    def run_stream(name):
        batches = [{}, {}, {}]
        for table in TABLES:
            rows = pq.read_table(Path(awkward_dir) / f"{table}.parquet")
            rows = rows.take(random.Random(table).sample(range(len(rows)), len(rows)))
            is_static = (name, table) == ("stream_claim_alerts", "policy_events")
            # Keep the last batch small so that it triggers pre-filtering of the stored tables.
            boundaries = (
                [0, len(rows)]
                if is_static
                else [0, len(rows) // 2, len(rows) - 60, len(rows)]
            )
            for batch, (start, end) in zip(batches, pairwise(boundaries), strict=False):
                batch[table] = rows[start:end]
        return ordeal.run(STREAMS[name], batches)

    return run_ahead(
        test_shuffled_batches_and_crashes_change_nothing, run_stream, "name"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_batches_and_crashes_change_nothing(name, results, awkward_dir):
    assert_matches_sql(STREAMS[name], results[(name,)].result(), awkward_dir)


def test_injected_booking_anomalies_are_flagged_exactly_once(spark, ordeal):
    baseline = [(f"usual {month}", 30 * month, 100.0 + month) for month in range(10)]
    anomalies = [
        ("large", 300, 12_000.0),
        ("rapid", 300.001, 100.0),
        ("silent", 900, 100.0),
    ]
    benign = [
        ("late", 45, 100.0),
        ("large", 300, 12_000.0),
        ("void", 930, float("nan")),
    ]
    payloads = [
        {
            "booking_id": booking_id,
            "transaction_date": day(day_offset),
            "amount": amount,
        }
        | {"policy_id": "P", "transaction_type": "PREMIUM", "currency": "EUR"}
        for booking_id, day_offset, amount in baseline + anomalies + benign
    ]
    # An amount that is an outlier for one policy is normal for another.
    payloads += [
        payload | {"booking_id": f"fleet {i}", "policy_id": "F", "amount": 12_000.0}
        for i, payload in enumerate(payloads[: len(baseline)])
    ]
    bookings = events(spark, BOOKINGS, *payloads).toArrow()
    policies = events(
        spark, POLICIES, {"policy_id": "P", "premium_amount": 1200.0}
    ).toArrow()
    batches = [
        {"booking_events": bookings[:7], "policy_events": policies},
        {"booking_events": bookings[7:11]},
        {"booking_events": bookings[11:]},
    ]
    assert collect_sorted_rows(
        ordeal.run(stream_booking_anomalies, batches).select("booking_id", "anomaly")
    ) == [
        ("large", "OVER_PREMIUM"),
        ("large", "UNUSUAL_AMOUNT"),
        ("rapid", "RAPID_REPEAT"),
        ("silent", "AFTER_SILENCE"),
    ]


@pytest.fixture
def lakehouse(lakehouse):
    """Disable catalog views, which would read the files that some tests corrupt."""
    return replace(lakehouse, in_catalog=False)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends events to a topic's table and returns its full stream."""
    dataset = Dataset(spark, str(tmp_path))

    def append_events(topic, *payloads):
        events(spark, topic, *payloads).write.parquet(
            dataset.path(topic.event_table), mode="append"
        )
        return dataset.event_stream(topic)

    return append_events


def corrupt_table_files(table):
    """Corrupt a table's Parquet files so that any later read of them fails."""
    for file in Path(table.folder.location).rglob("*.parquet"):
        file.write_bytes(b"no longer Parquet")


def read_last_write(spark, table, *columns):
    folder = table.folder.path(table.snapshot().folders_of()[-1])
    return collect_sorted_rows(spark.read.parquet(folder).select(*columns))


def test_deduplication_does_not_read_stored_rows(spark, lakehouse, deliver):
    first_stream = deliver(BOOKINGS, {"event_id": "A"}, {"event_id": "B"})
    corrupt_table_files(deduplicate_events(lakehouse, first_stream, "cleaned"))
    second_stream = deliver(
        BOOKINGS, *[{"event_id": event_id, "kafka_offset": 7} for event_id in "BC"]
    )
    table = deduplicate_events(lakehouse, second_stream, "cleaned")
    assert read_last_write(spark, table, "event_id", "kafka_offset") == [
        ("B", 1),
        ("C", 7),
    ]


def test_payout_matching_does_not_read_or_rewrite_out_of_window_payments(
    spark, lakehouse, deliver
):
    base_payload = {"policy_id": "P", "claim_amount": 5.0}
    for key, timestamp in (("old", day(1)), ("new", day(300))):
        claim = {"claim_id": key, "claim_status": "PAID", "event_timestamp": timestamp}
        booking = {
            "booking_id": key,
            "transaction_type": "CLAIM_PAYOUT",
            "transaction_date": timestamp,
        }
        streams = deliver(CLAIMS, base_payload | claim), deliver(
            BOOKINGS, base_payload | booking | {"amount": -5.0}
        )
        table = maintain_payout_matches(lakehouse, *streams)
        assert read_last_write(spark, table, "claim_id", "booking_id") == [(key, key)]
        for live_table in lakehouse.tables(Layer.LIVE).values():
            corrupt_table_files(live_table)


def test_hot_policy_is_bucketed_by_week_without_rewriting_other_policies(
    spark, lakehouse, deliver
):
    def make_claims(policy_id, claim_numbers):
        base_payload = {"policy_id": policy_id, "event_type": "CLAIM_CREATED"}
        return [
            base_payload | {"claim_id": str(n), "event_timestamp": day(n / 100)}
            for n in claim_numbers
        ]

    first_stream = deliver(
        CLAIMS, *make_claims("hot", range(200)), *make_claims("P", range(3))
    )
    maintain_bursts(lakehouse, first_stream)
    table = maintain_bursts(
        lakehouse, deliver(CLAIMS, *make_claims("hot", range(199, 202)))
    )
    assert read_last_write(spark, table, "policy_id", "claim_count") == [("hot", 202)]
    assert lakehouse.read(Layer.LIVE, "claim_report_slots").count() == 3


def test_out_of_range_amount_is_quarantined_without_blocking_totals(lakehouse, deliver):
    amounts = {"absurd": 1e17, "usual": 2.5}
    bookings = [
        {"booking_id": booking_id, "amount": amount}
        for booking_id, amount in amounts.items()
    ]
    stream = deliver(
        BOOKINGS, *[booking | {"transaction_date": day(1)} for booking in bookings]
    )
    totals_df = maintain_daily_totals(lakehouse, stream).read()
    assert collect_sorted_rows(totals_df.select("booking_count", "inflow_cents")) == [
        (2, 250)
    ]
    quarantined_df = lakehouse.read(Layer.QUARANTINE, INVALID_AMOUNTS_TABLE).select(
        "booking_id", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [("absurd", "AMOUNT_OUT_OF_RANGE")]


def test_unconfigured_session_uses_rocksdb_state_store(spark, deliver, tmp_path):
    session = spark.newSession()
    for setting in STATE_STORE_SETTINGS:
        session.conf.unset(setting)
    deliver(POLICIES, {"policy_id": "P"})
    lakehouse = Lakehouse(session, "acme", "test", str(tmp_path))
    maintain_dimension(
        lakehouse, Dataset(session, str(tmp_path)).event_stream(POLICIES), DIM_POLICY
    )
    offset_log = Path(
        lakehouse.checkpoint(Layer.LIVE, DIM_POLICY.table), "offsets", "0"
    )
    assert "RocksDBStateStoreProvider" in offset_log.read_text()
    assert not any(session.conf.get(setting, None) for setting in STATE_STORE_SETTINGS)


def test_stream_with_trigger_interval_keeps_running(spark, lakehouse, producer):
    table = lakehouse.table(Layer.LIVE, "message_quality")

    def wait_for_daily_rows(expected_count):
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().count() == expected_count):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            monitor_quality, lakehouse, producer.archive, [CLAIMS], every="1 second"
        )
        try:
            for num_days, value in enumerate([{"claim_id": "C"}, None], 1):
                producer.send(CLAIMS, value)
                wait_for_daily_rows(num_days)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(table.read().select("tombstones", "passed")) == [
        (0, True),
        (1, False),
    ]
