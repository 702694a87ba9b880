"""Test message and extract ingestion. All malformed payloads and credentials are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.streaming import DataStreamReader

from tests.comparing import get_query_plan, collect_sorted_rows
from tidevault.ingestion.extracts import read_lines
from tidevault.ingestion.payloads import RESCUED_DATA, flatten
from tidevault.ingestion.quarantine import find_invalid_messages, quarantine_messages
from tidevault.jobs.queries import secured_broker_ingest
from tidevault.plans.insurer import AGENTS, CLAIMS, TOPICS
from tidevault.sources import broker
from tidevault.sources.broker import KafkaBroker

NOON = datetime(2025, 1, 5, 12, tzinfo=UTC)


@pytest.fixture
def flattened(strained_spark, producer):
    def send_and_flatten(topic, payloads, *columns):
        producer.send(topic, *payloads)
        flattened_df = flatten(
            strained_spark.read.parquet(producer.archive.path), topic.schema
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                flattened_df.select("kafka_offset", *columns)
            )
        ]

    return send_and_flatten


@pytest.mark.parametrize(
    ("topic", "field", "readable", "mistyped"),
    [
        (
            CLAIMS,
            "claim_amount",
            {"17": 17.0, "-1.5e2": -150.0},
            ['"17"', '"NaN"', "true", "[1]"],
        ),
        (CLAIMS, "claim_amount", {}, ['{"x":1,"x":2}']),
        (
            CLAIMS,
            "policy_id",
            {"1.10": "1.10", "1e3": "1e3", "[1.10,true]": "[1.10,true]"},
            [],
        ),
        (CLAIMS, "policy_id", {r'"\": 1, \\"': '": 1, \\', "true": "true"}, []),
        (CLAIMS, "fraud_flag", {"false": False}, ['"true"', "1"]),
        (AGENTS, "experience_years", {"-1": -1}, ["1.5", '"3"', "2147483648"]),
        (
            CLAIMS,
            "claim_date",
            {'"2025-01-05"': date(2025, 1, 5)},
            ['"2025-1-5"', '"2025-02-30"'],
        ),
        (
            CLAIMS,
            "claim_status",
            {'" a "': " a ", "17": "17", '{"a":1}': '{"a":1}'},
            [],
        ),
        (
            CLAIMS,
            "event_timestamp",
            {
                '"2025-01-05T12:00:00"': NOON,
                '"2025-01-05T12:00Z"': NOON,
                '"2025-01-05T12:00"': NOON,
                '"2025-01-05T13:00+01:00"': NOON,
                '"2025-01-05T07:00:00-05:00"': NOON,
                '"2025-01-05T12:00:00.000001Z"': NOON.replace(microsecond=1),
            },
            ['"2025-01-05"', "1736078400", '"yesterday"'],
        ),
    ],
)
def test_mistyped_field_is_null_and_payload_is_rescued(
    flattened, topic, field, readable, mistyped
):
    def build_payload(value):
        return f'{{"{field}": {value}, "{topic.key}": "K"}}'

    payloads = [
        build_payload(value).encode() for value in ["null", *readable, *mistyped]
    ]
    assert flattened(topic, payloads, topic.key, field, RESCUED_DATA) == [
        *[("K", value, None) for value in [None, *readable.values()]],
        *[("K", None, build_payload(value)) for value in mistyped],
    ]


def test_payload_other_than_single_json_object_is_rescued_with_null_fields(flattened):
    valid = '{"claim_id": "K"}'
    malformed = [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
    ]
    malformed += [f"{valid},{valid}", valid + ",{}]}", valid + '],"more":[']
    malformed += [
        '{1: 2, "claim_id": "K"}',
        '{"claim_id": 01}',
        '{"claim_id": 1 2}',
        "17",
    ]
    actual = flattened(
        CLAIMS, [payload.encode() for payload in malformed], "claim_id", RESCUED_DATA
    )
    assert actual == [(None, payload) for payload in malformed]


def test_tombstones_and_blank_payloads_are_kept_without_rescued_data(flattened):
    assert (
        flattened(CLAIMS, [None, b"", b" \n"], "claim_id", RESCUED_DATA)
        == [(None, None)] * 3
    )


def test_json_keys_are_case_sensitive_and_last_duplicate_wins(flattened):
    payloads = [
        b'{"CLAIM_ID": "K"}',
        b'{"claim_id": "A", "other": [1], "claim_id": "\\u00e9"}',
    ]
    assert flattened(CLAIMS, payloads, "claim_id", RESCUED_DATA) == [
        (None, None),
        ("é", None),
    ]


def test_quarantine_preserves_raw_bytes_and_is_idempotent(lakehouse, producer):
    invalid_utf8 = b'{"claim_id": "\xff"}'
    mistyped = b'{"fraud_flag": 1, "claim_amount": "1"}'
    producer.send(CLAIMS, None, invalid_utf8, mistyped, b"{}", {"claim_id": ""})
    for _ in range(2):
        table = quarantine_messages(lakehouse, producer.archive.read(), [CLAIMS])
    assert collect_sorted_rows(
        table.read().select("kafka_offset", "reason", "bad_fields", "msg_value")
    ) == [
        (0, "TOMBSTONE", None, None),
        (1, "MALFORMED", None, invalid_utf8),
        (2, "MISTYPED", "claim_amount,fraud_flag", mistyped),
        (3, "NO_ID", None, b"{}"),
    ]


def test_quarantine_reads_all_topics_in_single_scan(producer):
    producer.send(CLAIMS, None)
    assert (
        get_query_plan(find_invalid_messages(producer.archive.read(), TOPICS)).count(
            "ReadSchema"
        )
        == 1
    )


def test_explicit_source_takes_precedence_over_env_var(spark, producer, monkeypatch):
    monkeypatch.setenv(broker.SERVERS_ENV_VAR, "broker.example:9093")
    producer.send(CLAIMS, None)
    summary_df = secured_broker_ingest(spark, "unused", producer.archive)
    assert collect_sorted_rows(summary_df) == [("archive:claims", "claims", 0, 1, 0, 0)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_by_file = {
        "agents/a.csv": [f"row {n}" if n % 7 else "" for n in range(400)],
        "x/a.csv": ["one"],
    }
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).parent.mkdir()
        (tmp_path / file_name).write_text("\r\n".join(lines) + "\r\n")
    assert collect_sorted_rows(
        read_lines(session, str(tmp_path)).drop("landed_at")
    ) == [
        (file_name, line_no, file_name.split("/")[0], line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_configured_broker_is_read_over_sasl_ssl_from_earliest_offset(
    spark, producer, monkeypatch
):
    """Stub the Kafka connector with a file stream of the same columns, so no broker is needed."""
    producer.send(CLAIMS, {"claim_id": "K"}, None)
    options_by_topic = {}

    def fake_load(_, **options):
        options_by_topic[options["subscribe"]] = options
        stream_df = spark.readStream.schema(broker.MESSAGE_SCHEMA).parquet(
            producer.archive.path
        )
        topic_df = stream_df.filter(stream_df.topic == options["subscribe"])
        columns = (
            "topic",
            "partition",
            "offset",
            "timestamp",
            "timestampType",
            "key",
            "value",
        )
        return topic_df.toDF(*columns).select(sorted(columns))

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setenv(broker.SERVERS_ENV_VAR, "broker.example:9093")
    monkeypatch.setenv(broker.USERNAME_ENV_VAR, "reader")
    monkeypatch.setenv(broker.PASSWORD_ENV_VAR, 'made"up\\')
    summary_df = secured_broker_ingest(spark, "unused")
    assert collect_sorted_rows(summary_df) == [("kafka:claims", "claims", 0, 2, 0, 1)]
    assert len(options_by_topic) == 6
    jaas_config = options_by_topic["claims"].pop("kafka.sasl.jaas.config")
    assert jaas_config.endswith(
        r'PlainLoginModule required username="reader" password="made\"up\\";'
    )
    assert options_by_topic["claims"] == {
        "format": "kafka",
        "subscribe": "claims",
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
    }


def test_broker_requires_credentials_enforces_sasl_ssl_and_hides_password(spark):
    with pytest.raises(ValueError, match="password"):
        KafkaBroker(spark, "broker.example:9093", "reader", "")
    plaintext_options = {"kafka.security.protocol": "PLAINTEXT"}
    source = KafkaBroker(
        spark, "broker.example:9093", "reader", "made-up", plaintext_options
    )
    assert source.connector_options(CLAIMS)["kafka.security.protocol"] == "SASL_SSL"
    assert "made-up" not in repr(source)
