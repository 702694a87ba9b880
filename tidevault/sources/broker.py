"""Raw message sources. All share a seven-column schema, so jobs can use them interchangeably."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tidevault.operators.frames import schema_of, union_all
from tidevault.plans.specs import Topic
from tidevault.sources.datasets import Dataset, stream_parquet
from tidevault.sources.lakehouse import Lakehouse, Layer

MESSAGE_SCHEMA = schema_of(
    topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
MESSAGE_ID_COLUMNS = ("topic", "kafka_partition", "kafka_offset")

# Read credentials from environment variables to keep them out of process lists and job logs.
SERVERS_ENV_VAR = "TIDEVAULT_BROKER_SERVERS"
USERNAME_ENV_VAR = "TIDEVAULT_BROKER_USERNAME"
PASSWORD_ENV_VAR = "TIDEVAULT_BROKER_PASSWORD"

# The Kafka connector's column names, in ``MESSAGE_SCHEMA`` order.
_CONNECTOR_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "key",
    "value",
)
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def filter_by_topics(messages: DataFrame, *topics: Topic) -> DataFrame:
    return messages.filter(col("topic").isin([topic.broker_topic for topic in topics]))


class MessageSource(Protocol):
    def stream(self, *topics: Topic) -> DataFrame:
        """Return the topics' messages as a streaming DataFrame with ``MESSAGE_SCHEMA``."""

    def describe(self, topic: Topic) -> str:
        """Return the source name used in run records."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka source that connects over TLS with SASL/PLAIN. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` to limit the micro-batch
    size and ``minPartitions`` to split a hot Kafka partition across several tasks.
    """

    spark: SparkSession
    bootstrap_servers: str
    username: str = field(repr=False)
    password: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not (self.bootstrap_servers and self.username and self.password):
            raise ValueError(
                "a broker needs bootstrap servers, a username and a password"
            )

    @classmethod
    def from_environment(
        cls,
        spark: SparkSession,
        bootstrap_servers: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Self | None:
        """Create a Kafka source with credentials from environment variables.

        Return None if bootstrap servers are neither passed in nor set in the environment.
        """
        servers = bootstrap_servers or os.environ.get(SERVERS_ENV_VAR)
        credentials = os.environ.get(USERNAME_ENV_VAR, ""), os.environ.get(
            PASSWORD_ENV_VAR, ""
        )
        return cls(spark, servers, *credentials, options or {}) if servers else None

    def connector_options(self, *topics: Topic) -> dict[str, str]:
        """Build the connector options. By default, the first run starts at the earliest offset."""
        credentials = f"username={_quote_jaas_string(self.username)} password={_quote_jaas_string(self.password)}"
        return {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": ",".join(topic.broker_topic for topic in topics),
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN_MODULE} required {credentials};",
        }

    def stream(self, *topics: Topic) -> DataFrame:
        records = self.spark.readStream.load(
            format="kafka", **self.connector_options(*topics)
        )
        return records.select(*_CONNECTOR_COLUMNS).toDF(*MESSAGE_SCHEMA.names)

    def describe(self, topic: Topic) -> str:
        return f"kafka:{topic.broker_topic}"


@dataclass(frozen=True)
class MessageArchive:
    """A Parquet archive of messages from any topic, for backfills and running without a broker.

    ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger`` to limit the micro-batch
    size.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, dataset: Dataset) -> Self:
        """Create an archive backed by an exported dataset's ``broker_messages`` table."""
        return cls(dataset.spark, dataset.path("broker_messages"))

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, *topics: Topic) -> DataFrame:
        messages = stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, **self.options)
        return filter_by_topics(messages, *topics)

    def describe(self, topic: Topic) -> str:
        return f"archive:{topic.broker_topic}"


@dataclass(frozen=True)
class BronzeTables:
    """A message source backed by the bronze layer. ``options`` are passed to the file source."""

    lakehouse: Lakehouse
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, *topics: Topic) -> DataFrame:
        """Read all messages for the given topics as a batch DataFrame."""
        return union_all(
            self.lakehouse.read(Layer.BRONZE, topic.name) for topic in topics
        )

    def stream(self, *topics: Topic) -> DataFrame:
        tables = [
            self.lakehouse.stream_table(Layer.BRONZE, topic.name) for topic in topics
        ]
        return union_all(table.read_stream(**self.options) for table in tables)

    def describe(self, topic: Topic) -> str:
        return self.lakehouse.table_name(Layer.BRONZE, topic.name)


def _quote_jaas_string(text: str) -> str:
    """Quote and escape a credential to prevent injection of JAAS login options."""
    escapes = str.maketrans({"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"})
    return f'"{text.translate(escapes)}"'
