"""Helpers for building test inputs. All IDs and messages built with them are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidevault.operators.frames import create_local_df
from tidevault.plans.specs import Topic
from tidevault.sources.broker import MESSAGE_SCHEMA, MessageArchive


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def events(spark: SparkSession, topic: Topic, *payloads: dict) -> DataFrame:
    """Build typed events with sequential offsets, unless a payload sets ``kafka_offset``."""
    rows = [
        _make_kafka_metadata(payload.get("kafka_offset", i)) | payload
        for i, payload in enumerate(payloads)
    ]
    return create_local_df(spark, rows, topic.event_schema)


class Producer:
    """Test producer that writes messages to an archive, one Parquet file per ``send`` call."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.archive = MessageArchive(spark, str(folder), {"maxFilesPerTrigger": "1"})
        self._folder = folder
        self._sent = 0

    def send(self, topic: Topic, *values: dict | bytes | None) -> None:
        rows = [
            _make_kafka_metadata(offset)
            | {
                "topic": topic.broker_topic,
                "timestamp_type": 0,
                "msg_value": (
                    json.dumps(value).encode() if isinstance(value, dict) else value
                ),
            }
            for offset, value in enumerate(values, self._sent)
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(MESSAGE_SCHEMA))
        staging_path = self._folder / "_unfinished"
        pq.write_table(table, staging_path)
        staging_path.rename(self._folder / f"{self._sent}.parquet")
        self._sent += len(values)


def _make_kafka_metadata(offset: int) -> dict:
    return {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": day(400 + offset),
    }
