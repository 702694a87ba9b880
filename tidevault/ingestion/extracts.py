"""Read and validate batch CSV extracts of master data, represented as one row per line.

Each row has the columns ``file_name, line_no, topic, landed_at, line_text``. Line 1 of a file is
its header; every other line contains the fields of the topic's schema in order.
"""

from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    split_part,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import TimestampType

from tidevault.functions.parsing import (
    split_csv_fields,
    csv_value,
    parse_as_type,
    parse_whole_second_timestamp,
)
from tidevault.operators.frames import materialize, union_all, with_column_once
from tidevault.operators.merge import insert_new
from tidevault.operators.ordered import running_count, scan
from tidevault.operators.picks import first_per_key
from tidevault.plans.specs import EVENT_TIME, Topic
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.tables import Table

LINE_ID = ("file_name", "line_no")


class LineClass(StrEnum):
    """Classification of an extract line. The first matching class applies."""

    HEADER = "HEADER"
    BLANK = "BLANK"
    MALFORMED = "MALFORMED"
    NO_ID = "NO_ID"
    BAD_TIME = "BAD_TIME"
    ACCEPTED = "ACCEPTED"


_REJECTED_CLASSES = (
    LineClass.BLANK,
    LineClass.MALFORMED,
    LineClass.NO_ID,
    LineClass.BAD_TIME,
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV lines from a folder that has one subfolder per topic, named after the topic.

    Spark reads a large file in several splits, so lines are numbered by split and then by their
    order within it. ``landed_at`` is the file's modification time.
    """
    path = col("_metadata.file_path")
    raw_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        substring_index(path, "/", -2).alias("file_name"),
        split_part(path, lit("/"), lit(-2)).alias("topic"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_place"),
    )
    numbered_df = scan(
        materialize(raw_df),
        ["file_name"],
        ["_split", "_place"],
        line_no=running_count(),
    )
    return numbered_df.select(*LINE_ID, "topic", "landed_at", "line_text")


def parse_lines(lines: DataFrame, topic: Topic) -> DataFrame:
    """Parse the topic's lines, adding a typed ``record`` and a ``line_class``.

    Whitespace is not trimmed. Empty and unparseable fields become null.
    """
    topic_df = lines.filter(col("topic") == topic.name)
    split_df = with_column_once(
        topic_df, "_fields", split_csv_fields(col("line_text"), len(topic.schema))
    )
    values = []
    for index, field in enumerate(topic.schema):
        raw_value = csv_value(get("_fields", index))
        is_timestamp = isinstance(field.dataType, TimestampType)
        value = (
            parse_whole_second_timestamp(raw_value)
            if is_timestamp
            else parse_as_type(raw_value, field.dataType)
        )
        values.append(value.alias(field.name))
    line_class = (
        when(col("line_no") <= 1, LineClass.HEADER)
        .when(col("line_text") == "", LineClass.BLANK)
        .when(isnull("_fields"), LineClass.MALFORMED)
        .when(col("record")[topic.key].isNull(), LineClass.NO_ID)
        .when(col("record")[EVENT_TIME].isNull(), LineClass.BAD_TIME)
        .otherwise(LineClass.ACCEPTED)
    )
    typed_df = with_column_once(split_df, "record", struct(values))
    return typed_df.select(*lines.columns, "record", line_class.alias("line_class"))


def get_accepted_records(lines: DataFrame, topic: Topic) -> DataFrame:
    """Return the topic's accepted records with their source file, line number and landing time."""
    accepted_df = parse_lines(lines, topic).filter(
        col("line_class") == LineClass.ACCEPTED
    )
    return accepted_df.select("record.*", *LINE_ID, "landed_at")


def classify_lines(lines: DataFrame, topics: Iterable[Topic]) -> DataFrame:
    """Return the lines of the given topics with their ``line_class`` and ``business_key``."""
    return union_all(
        parse_lines(lines, topic).select(
            *lines.columns,
            "line_class",
            col("record")[topic.key].cast("string").alias("business_key"),
        )
        for topic in topics
    )


def build_file_report(classified_df: DataFrame) -> DataFrame:
    """Count the data lines in each class and the distinct accepted business keys per file."""
    line_class = col("line_class")
    accepted_key = when(line_class == LineClass.ACCEPTED, col("business_key"))
    return classified_df.groupBy("file_name", "topic").agg(
        count_if(line_class != LineClass.HEADER).alias("data_lines"),
        *[
            count_if(line_class == class_name).alias(f"{class_name.lower()}_lines")
            for class_name in (*_REJECTED_CLASSES, LineClass.ACCEPTED)
        ],
        count_distinct(accepted_key).alias("distinct_ids"),
    )


def quarantine_lines(lakehouse: Lakehouse, classified_df: DataFrame) -> Table:
    """Insert rejected lines and their reasons into the quarantine table, skipping duplicates."""
    rejected_df = classified_df.filter(
        col("line_class").isin(*_REJECTED_CLASSES)
    ).select(
        *LINE_ID, "topic", "landed_at", "line_text", col("line_class").alias("reason")
    )
    table = lakehouse.table(Layer.QUARANTINE, "extract_lines")
    insert_new(table, first_per_key(rejected_df, LINE_ID, ["landed_at"]), LINE_ID)
    return table
