"""Tests for queries on small synthetic datasets with hand-computed expected results."""

import hashlib
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import day, make_df
from tests.comparing import collect_sorted_rows
from tidevault.quality import rules
from tidevault.query import AREAS, discover_queries

QUERIES = discover_queries(*AREAS)
KNOWN_HASH_KEY = hashlib.md5(b"b").hexdigest()
# Both pairs concatenate to "a||b", so they share one link row.
COLLIDING_KEYS = [("a||b", None), ("a", "b")]
EXPECTED_KEY_PAIRS = [("a", KNOWN_HASH_KEY), ("a||b", None)]


def make_colliding_rows(key_column: str) -> list[dict]:
    return [
        {key_column: business_key, "policy_id": policy_id}
        for business_key, policy_id in COLLIDING_KEYS
    ]


def message(topic: str, value: dict | None, key: str = "") -> dict:
    encoded = value and json.dumps(value).encode()
    return {
        "topic": topic,
        "timestamp_type": 0,
        "msg_key": key.encode(),
        "msg_value": encoded,
    }


def write_dataset(folder: Path, like: str, **tables: list[dict]) -> str:
    """Write the given rows with Kafka timestamps one day apart, leaving all other tables empty."""
    for path in Path(like).glob("*.parquet"):
        rows = [
            {
                "kafka_partition": 0,
                "kafka_offset": offset,
                "kafka_timestamp": day(400 + offset),
            }
            | row
            for offset, row in enumerate(tables.get(path.stem, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(path)), folder / path.name
        )
    return str(folder)


COLLISION_CASES = {
    "fact_claims": (["claim_id", "policy_hash_key"], [("a", None), ("a||b", None)]),
    "fact_bookings": (["booking_id", "policy_hash_key"], EXPECTED_KEY_PAIRS),
    "fact_risks_from_spec": (["risk_id", "policy_hash_key"], EXPECTED_KEY_PAIRS),
    "kafka_to_gold": (["claim_id", "policy_hash_key"], EXPECTED_KEY_PAIRS),
    # Each pair appears in two fact tables; the policy appears in its dimension and its own fact.
    "rdv_to_gold": (
        ["business_key", "policy_hash_key"],
        sorted([*EXPECTED_KEY_PAIRS, ("b", None)] * 2),
    ),
    "fact_grain_check": (
        ["table_name", "fact_rows", "business_keys", "unresolved_rows"],
        [
            ("fact_bookings", 2, 2, 1),
            ("fact_claims", 2, 2, 1),
            ("fact_policies", 1, 1, 1),
        ],
    ),
    "onboard_payments_topic": (["payment_id", "link_count"], [("a", 1), ("a||b", 1)]),
    "links_to_policy": (["policy_hash_key"], [(None,)] * 3),
}


@pytest.fixture(scope="module")
def collision_results(spark, tmp_path_factory, empty_dir, run_ahead):
    folder = write_dataset(
        tmp_path_factory.mktemp("collisions"),
        empty_dir,
        policy_events=[{"policy_id": "b"}],
        broker_messages=[
            message("payments", value) for value in make_colliding_rows("payment_id")
        ],
        **{
            f"{name}_events": make_colliding_rows(f"{name}_id")
            for name in ("booking", "claim", "risk")
        },
    )

    def run_query(name):
        return collect_sorted_rows(
            QUERIES[name](spark, folder).select(COLLISION_CASES[name][0])
        )

    return run_ahead(test_ids_that_collide_in_a_link, run_query, "name")


@pytest.mark.parametrize("name", COLLISION_CASES)
def test_ids_that_collide_in_a_link(name, collision_results):
    assert collision_results[(name,)].result() == COLLISION_CASES[name][1]


@pytest.fixture
def result(spark, tmp_path, empty_dir):
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path, empty_dir, **tables)
    )


def test_incremental_load_reports_updates_and_unchanged_tables(result):
    existing_claim = {"claim_id": "A", "claim_amount": 1.0}
    values = [existing_claim | {"claim_amount": 2.0}, {"claim_id": "B"}, None]
    messages = [message("claims", value) for value in values]
    report_df = result(
        "rdv_load_new_messages", claim_events=[existing_claim], broker_messages=messages
    )
    counts = {
        table_name: tuple(metrics)
        for table_name, *metrics in collect_sorted_rows(report_df)
    }
    # Row counts, in order: read, rejected, inserted, updated, skipped and stored.
    assert counts.pop("sat_claim") == (3, 1, 1, 1, 1, 2)
    assert (
        counts.pop("hub_claim") == counts.pop("link_claim_policy") == (3, 1, 1, 0, 2, 2)
    )
    assert list(counts.values()) == [(0,) * 6] * 13


def test_duplicate_claims_uses_latest_claim_state(result):
    loss = {"policy_id": "P", "claim_date": date(2024, 3, 1), "claim_amount": 10.0}
    claims = [loss | {"claim_id": claim_id} for claim_id in "CBA"]
    claims += [
        loss | {"claim_id": "A", "claim_amount": 11.0},
        loss | {"claim_id": None},
    ]
    claims += [loss | {"claim_id": claim_id, "policy_id": None} for claim_id in "DE"]
    duplicates_df = result("duplicate_claims", claim_events=claims)
    columns = "claim_id", "claim_cents", "first_claim_id", "claims_for_loss"
    assert collect_sorted_rows(duplicates_df.select(*columns)) == [
        ("B", 1_000, "B", 2),
        ("C", 1_000, "B", 2),
    ]


def test_record_is_deleted_from_first_tombstone_until_recreated(result):
    values = [{"name": "A"}, {"name": "B"}, None, None, {"name": "C"}]
    messages = [message("agents", value, "K") for value in values]
    periods_df = result("sat_record_status", broker_messages=messages)
    assert collect_sorted_rows(
        periods_df.select("changed_at", "superseded_at", "is_deleted")
    ) == [
        (day(400), day(402), False),
        (day(402), day(404), True),
        (day(404), None, False),
    ]


def test_booking_joins_to_customer_as_of_transaction_date(result):
    valid_from_by_customer = {"first": day(10), "second": day(20)}
    policies = [
        {"policy_id": "P", "customer_id": customer_id, "event_timestamp": valid_from}
        for customer_id, valid_from in valid_from_by_customer.items()
    ]
    bookings = [
        {
            "booking_id": f"{day_offset:02}",
            "policy_id": "P",
            "transaction_date": day(day_offset),
        }
        for day_offset in (5, 19, 20)
    ]
    actual_df = result(
        "fact_bookings_as_of", policy_events=policies, booking_events=bookings
    )
    expected = [("05", None), ("19", "first"), ("20", "second")]
    assert (
        collect_sorted_rows(actual_df.select("booking_id", "customer_id")) == expected
    )


def test_rules_on_unknown_columns_are_excluded_from_query_plan(spark, monkeypatch):
    metric_keys, original_measure = [], rules._measure
    monkeypatch.setattr(
        rules,
        "_measure",
        lambda named, tables: metric_keys.extend(named)
        or original_measure(metric_keys, tables),
    )
    rules_df = spark.range(900).selectExpr(
        "'numbers' AS table_name",
        "array('row_count_min', 'null_rate', string(id))[int(id % 3)] AS check_type",
        *[
            f"string(id) AS {name}"
            for name in ("column_name", "ref_table", "ref_column")
        ],
        "1.0D AS threshold",
        "'WARNING' AS severity",
    )
    outcomes_df = rules.evaluate(
        rules_df, {"numbers": make_df(spark, "value int", [(1,)])}
    )
    assert collect_sorted_rows(outcomes_df.groupBy("outcome").count()) == [
        ("PASS", 300),
        ("SKIPPED", 600),
    ]
    assert len(metric_keys) == 1
