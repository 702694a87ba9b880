"""Reports on raw messages, extract files and schemas in a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tidevault.audit.records import SCHEMA_CHANGES_TABLE
from tidevault.audit.run import JobRun
from tidevault.ingestion.drift import find_unknown_fields, diff_schema_versions
from tidevault.ingestion.extracts import (
    classify_lines,
    build_file_report,
    quarantine_lines,
)
from tidevault.ingestion.offsets import get_latest_per_key, find_offset_gaps
from tidevault.ingestion.payloads import decode_utf8
from tidevault.ingestion.quarantine import quarantine_messages
from tidevault.plans.insurer import AGENTS, CUSTOMERS, TOPICS
from tidevault.sources.broker import MESSAGE_ID_COLUMNS, MessageArchive
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse


def corrupt_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each with its rejection reason."""
    table = quarantine_messages(
        Lakehouse.scratch(spark), _read_messages(spark, data_dir), TOPICS
    )
    raw_json = decode_utf8("msg_value").alias("raw_json")
    return table.read().select(*MESSAGE_ID_COLUMNS, "reason", "bad_fields", raw_json)


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields that the topic's schema does not declare.

    Parsing ignores these fields, so this is the only sign that a schema is out of date.
    """
    return find_unknown_fields(_read_messages(spark, data_dir), TOPICS)


def bronze_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and skew per topic and partition.

    A gap means that messages expired or were removed by log compaction before ingestion.
    """
    return find_offset_gaps(_read_messages(spark, data_dir))


def bronze_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per key, flagging entities deleted by a tombstone."""
    return get_latest_per_key(_read_messages(spark, data_dir))


def schema_drift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the field additions, removals and type changes in each registered schema version."""
    changes_df = diff_schema_versions(Dataset(spark, data_dir).read("schema_versions"))
    with JobRun(Lakehouse.scratch(spark), "schema_drift_log") as run:
        run.record_schema_changes(changes_df)
    return run.audit.read_complete(SCHEMA_CHANGES_TABLE).select(changes_df.columns)


def master_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the agent and customer extracts, quarantine rejected lines and report per file."""
    classified_df = classify_lines(
        Dataset(spark, data_dir).read("master_lines"), [AGENTS, CUSTOMERS]
    )
    quarantine_lines(Lakehouse.scratch(spark), classified_df)
    return build_file_report(classified_df)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return MessageArchive.of(Dataset(spark, data_dir)).read()
