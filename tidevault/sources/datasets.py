"""Read exported tables, each stored as a file or directory named ``NAME.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidevault.plans.specs import Topic


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a directory. A topic's typed events are in ``ENTITY_events``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` to skip schema inference from the Parquet footers."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def events(self, topic: Topic) -> DataFrame:
        return self.read(topic.event_table, topic.event_schema)

    def events_by_topic(self, *topics: Topic) -> dict[Topic, DataFrame]:
        return {topic: self.events(topic) for topic in topics}

    def event_stream(self, topic: Topic, **options: str) -> DataFrame:
        path = self.path(topic.event_table)
        return stream_parquet(self.spark, path, topic.event_schema, **options)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet directory or a single file.

    Spark's file source rejects non-directory paths, so the path is converted to a glob pattern.
    ``maxFileAge`` is raised because, by default, Spark ignores new files that are more than a week
    older than the latest file it has seen.
    """
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.options(**options).parquet(glob_pattern)
