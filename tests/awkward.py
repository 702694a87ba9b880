"""Small edge-case datasets. All people, IDs and messages are synthetic.

Values are drawn from small pools so that ties, collisions, nulls and boundary timestamps are
common. Keys are skewed: one ID of each kind accounts for about a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

from tidevault.audit.records import REPORT_SCHEMA
from tidevault.plans.insurer import AGENTS, CUSTOMERS, PAYMENTS, TOPICS
from tidevault.plans.specs import Topic
from tidevault.sources.broker import MESSAGE_SCHEMA

_BASE_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC)
    for day in [(2022, 12, 31), (2023, 4, 1), (2024, 3, 10), (2024, 7, 1), (2025, 1, 1)]
]
_TIME_OFFSETS = [
    timedelta(days, microseconds=micros) for days in (0, 7, 45) for micros in (-1, 0, 1)
]
_AMOUNTS = [0.0, 0.125, 0.0004, 100.0, 100.0, 100.0, 1.25e7, float("inf"), float("nan")]
_VALUES = {
    "name": ["Ann", "Ånn", "名前", "", "a||b"],
    "region": ["NORTH", "north", "UNKNOWN", "SOUTH"],
    "experience_years": [-1, 0, 7],
    "transaction_type": ["CLAIM_PAYOUT"] * 4
    + ["PREMIUM", " refund ", "COMMISSION", "FEE", ""],
    "currency": ["EUR", "EUR", "eur", ""],
    "claim_status": ["PAID", "PAID", " paid", "OPEN", "REJECTED", "  "],
    "fraud_flag": [True] + [False] * 9,
    "address": ["1 Elm Row", 'The "Old" Mill, 2', "a||", "||b", " ", "long " * 3000],
    "policy_type": ["AUTO", " auto", "HOME", ""],
    "status": ["ACTIVE", "ACTIVE", "active", "EXPIRED"],
    "risk_category": ["LOW", " high ", ""],
    "event_type": ["CLAIM_CREATED", "CLAIM_CREATED", "UPDATED"],
}
_INVALID_VALUES = [
    "17",
    "n/a",
    True,
    {"v": 1},
    [1],
    "2025-02-30",
    "2025-1-5",
    "",
    2**40,
]
_MALFORMED_MESSAGES = [
    None,
    "",
    "  ",
    "[]",
    "null",
    "not json",
    '{"cut": "of',
    "{} {}",
    "{}",
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for topic in TOPICS:
        events = [
            _random_payload(rng, topic) | _random_kafka_metadata(rng, offset)
            for offset in range(300)
        ]
        events += [
            event | _random_kafka_metadata(rng, 400 + n)
            for n, event in enumerate(events[:30])
        ]
        _write(folder, topic.event_table, events + events[-40:], topic.event_schema)
    messages = [
        _random_message(rng, topic, n)
        for topic in (*TOPICS, PAYMENTS)
        for n in range(0, 240, 2)
    ]
    _write(folder, "broker_messages", messages, MESSAGE_SCHEMA)
    lines = [
        _random_extract_line(rng, topic, n)
        for topic in (AGENTS, CUSTOMERS)
        for n in range(150)
    ]
    _write(folder, "master_lines", lines)
    reports = [_random_run_report(rng) for _ in range(200)]
    _write(folder, "run_reports", reports + reports[:20], REPORT_SCHEMA)
    check_results = [_random_check_result(rng) for _ in range(300)]
    _write(folder, "check_readings", check_results + check_results[:20])
    _write(folder, "schema_versions", _random_schema_versions(rng))
    _write(
        folder, "quality_rules", [_random_rule(rng, rule_id) for rule_id in range(60)]
    )
    _write(folder, "customer", [_make_customer(key) for key in range(-3, 4)])
    _write(folder, "orders", [_random_order(rng, key) for key in range(-20, 20)])


def write_empty_tables(folder: Path, like: Path) -> None:
    for path in like.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)


def _write(
    folder: Path, table_name: str, rows: list[dict], schema: StructType | None = None
) -> None:
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema) if schema else None)
    pq.write_table(table, folder / f"{table_name}.parquet")


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)


def _random_value(rng: random.Random, field: StructField) -> object:
    if rng.random() < 0.08:
        return None
    match field.name, field.dataType:
        case name, _ if name in _VALUES:
            return rng.choice(_VALUES[name])
        case "event_id", _:
            return f"e{rng.randrange(400)}"
        case "email", _:
            return rng.choice(["n/a", " U{}@x.example", "u{}@X.example"]).format(
                rng.randrange(900)
            )
        case "phone", _:
            return rng.choice(["555", "555-0{:03}", "(555) 0{:03}"]).format(
                rng.randrange(900)
            )
        case _, DoubleType():
            return rng.choice(_AMOUNTS) * rng.choice([1, -1])
        case _, TimestampType():
            return _random_timestamp(rng)
        case _, DateType():
            return date.max if rng.random() < 0.05 else _random_timestamp(rng).date()
    regular_key = f"K{rng.randrange(60)}"
    edge_case_key = rng.choice(
        [
            "",
            "k1",
            " K1",
            "K1||K2",
            "K2||K1",
            "K:9",
            "\U0001f511",
            "Ｋ",
            "k" + regular_key,
        ]
    )
    return rng.choices(["K1", regular_key, edge_case_key], [3, 5, 1])[0]


def _random_payload(rng: random.Random, topic: Topic) -> dict:
    return {field.name: _random_value(rng, field) for field in topic.schema}


def _random_kafka_metadata(rng: random.Random, offset: int) -> dict:
    return {
        "kafka_partition": rng.randrange(3),
        "kafka_offset": offset,
        "kafka_timestamp": _random_timestamp(rng),
    }


def _random_message(rng: random.Random, topic: Topic, offset: int) -> dict:
    payload = _random_payload(rng, topic)
    key = payload[topic.key]
    for name, value in payload.items():
        if isinstance(value, date):
            payload[name] = value.isoformat().replace(
                "+00:00", rng.choice(["", "Z", "+02:00"])
            )
        elif isinstance(value, float) and not abs(value) < 1e9:
            payload[name] = 17
    if rng.random() < 0.3:
        payload[rng.choice(topic.schema.names)] = rng.choice(_INVALID_VALUES)
    if rng.random() < 0.3:
        payload[rng.choice(["channel", "POLICY_ID", "trace"])] = rng.choice(
            [None, "web", {"a": 1}]
        )
    text = (
        rng.choice(_MALFORMED_MESSAGES) if rng.random() < 0.15 else json.dumps(payload)
    )
    return _random_kafka_metadata(rng, offset) | {
        "topic": topic.name,
        "timestamp_type": rng.randrange(2),
        "msg_key": key if key is None else key.encode(),
        "msg_value": text if text is None else text.encode(),
    }


def _random_extract_line(rng: random.Random, topic: Topic, row_index: int) -> dict:
    fields = []
    for value in _random_payload(rng, topic).values():
        text = "" if value is None else str(value)
        if isinstance(value, datetime):
            text = rng.choice(
                [f"{value:%Y-%m-%dT%H:%M:%S}"] * 6 + [text, "2024-02-30T00:00:00"]
            )
        fields.append(
            '"' + text.replace('"', '""') + '"' if rng.random() < 0.7 else text
        )
    text = ",".join(fields)
    return {
        "file_name": f"{topic.name}-{row_index % 3}.csv",
        "line_no": row_index // 3 + 1,
        "topic": topic.name,
        "landed_at": _BASE_TIMESTAMPS[row_index % 3 // 2],
        "line_text": rng.choice(
            [text] * 12 + ["", " ", text + ",", '"' + text, text[:9]]
        ),
    }


def _random_run_report(rng: random.Random) -> dict:
    tables = [f"t{i}" for i in range(60)] + [" t1 ", ""]
    return {
        "run_id": f"r{rng.randrange(40)}",
        "job_name": rng.choice(["load", "load", "build"]),
        "layer": "rdv",
        "status": rng.choice(["SUCCESS", "FAILED", "FAILED", "failed"]),
        "start_time": _random_timestamp(rng),
        "end_time": _random_timestamp(rng),
        "records_in": rng.choice([None, 0, 10]),
        "records_inserted": rng.choice([None, 3, 12]),
        "records_updated": rng.choice([None, 1]),
        "source_table": ",".join(rng.sample(tables, rng.randrange(4))) or None,
        "target_table": rng.choice([*tables, None]),
        "run_type": "MANUAL",
        "catalog_name": rng.choice(["a", "a", "A"]),
        "env": "dev",
        "error_message": rng.choice([None, "", " ", "\U0001f4a5" * 2001]),
    }


def _random_check_result(rng: random.Random) -> dict:
    metric_values = [
        0.0,
        4e-7,
        3e-6,
        1.23e-5,
        0.0001,
        0.00045,
        0.05,
        1.0,
        1.5,
        1.4e7,
        -0.5,
        1234567.125,
    ]
    return {
        "run_id": f"r{rng.randrange(3)}",
        "job_name": "load",
        "layer": "flatten",
        "topic": rng.choice([None, "claims"]),
        "table_name": rng.choice(["a", "a", "b"]),
        "column_name": rng.choice([None, "id"]),
        "check_type": rng.choice(
            ["null_rate", "row_count_min", "row_count_max", "NULL_RATE"]
        ),
        "severity": "WARNING",
        "threshold": rng.choice(metric_values),
        "actual": rng.choice(metric_values),
        "checked_at": _random_timestamp(rng),
    }


def _random_schema_versions(rng: random.Random) -> list[dict]:
    return [
        {
            "topic": topic,
            "schema_version": version,
            "registered_at": _random_timestamp(rng),
            "field_name": name,
            "field_type": rng.choice(["string", "string", "double"]),
        }
        for topic, versions in {"busy": range(1, 60, 3), "single": [4]}.items()
        for version in versions
        for name in rng.sample(["id", "ID", "amount", "note"], 3)
    ]


def _random_rule(rng: random.Random, rule_id: int) -> dict:
    tables = ["claim_events", "policy_events", "risk_events", "CLAIM_EVENTS"]
    columns = [
        "policy_id",
        "policy_id",
        "kafka_offset",
        "claim_date",
        "POLICY_ID",
        None,
    ]
    check_types = ["null_rate", "referential_integrity"] * 2 + [
        "row_count_min",
        "row_count_max",
        "other",
    ]
    return {
        "rule_id": rule_id,
        "table_name": rng.choice(tables),
        "check_type": rng.choice(check_types),
        "column_name": rng.choice(columns),
        "ref_table": rng.choice([*tables, None]),
        "ref_column": rng.choice(columns),
        "threshold": rng.choice([None, 0.1, 370.9, 369.5]),
        "severity": rng.choice([None, "CRITICAL"]),
    }


def _make_customer(key: int) -> dict:
    attributes = {
        "c_name": "Ann",
        "c_nationkey": 1,
        "c_acctbal": 0.5,
        "c_mktsegment": "RETAIL",
    }
    return {"c_custkey": key, **(attributes if key else dict.fromkeys(attributes))}


def _random_order(rng: random.Random, key: int) -> dict:
    return {
        "o_orderkey": key,
        "o_custkey": rng.choice([None, -3, 0, 0, 9]),
        "o_orderstatus": "O",
        "o_totalprice": rng.choice([None, 1.5]),
        "o_orderdate": rng.choice([None, _random_timestamp(rng).replace(tzinfo=None)]),
        "o_orderpriority": "LOW",
    }
