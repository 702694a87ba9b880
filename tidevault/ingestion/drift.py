"""Detect schema drift between declared schemas, and between a schema and actual payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import StringType, StructType

from tidevault.ingestion.payloads import parse_messages
from tidevault.operators.frames import create_local_df, materialize, schema_of
from tidevault.operators.joins import lookup_join
from tidevault.operators.ordered import following, previous, scan
from tidevault.plans.specs import Topic
from tidevault.sources.broker import filter_by_topics


def diff_fields(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare ``field_name, field_type`` rows per key and return one row per changed field.

    Names are matched exactly, so a rename appears as one removal and one addition.
    """
    joined_df = old_df.select(
        *keys, "field_name", col("field_type").alias("old_type")
    ).join(
        new_df.select(*keys, "field_name", col("field_type").alias("new_type")),
        [*keys, "field_name"],
        "full",
    )
    change_type = (
        when(isnull("old_type"), "FIELD_ADDED")
        .when(isnull("new_type"), "FIELD_REMOVED")
        .otherwise("TYPE_CHANGED")
    )
    return joined_df.filter(~equal_null("old_type", "new_type")).select(
        *keys, "field_name", change_type.alias("change_type"), "old_type", "new_type"
    )


def schema_changes(
    spark: SparkSession, topic: str, old_schema: StructType, new_schema: StructType
) -> DataFrame:
    """Return the differences between a topic's stored and declared schemas."""

    def build_fields_df(schema: StructType) -> DataFrame:
        field_rows = [
            {
                "topic": topic,
                "field_name": field.name,
                "field_type": field.dataType.simpleString(),
            }
            for field in schema
        ]
        row_schema = schema_of(
            topic=StringType(), field_name=StringType(), field_type=StringType()
        )
        return create_local_df(spark, field_rows, row_schema)

    return diff_fields(
        build_fields_df(old_schema), build_fields_df(new_schema), ["topic"]
    )


def diff_schema_versions(schema_versions: DataFrame) -> DataFrame:
    """Compare each version in a schema registry's history with the previous version."""
    version_keys = ["topic", "schema_version"]
    adjacent_versions_df = scan(
        schema_versions.select(version_keys).distinct(),
        ["topic"],
        ["schema_version"],
        older=previous("schema_version"),
        newer=following("schema_version"),
    )
    fields_df = lookup_join(
        schema_versions, adjacent_versions_df, version_keys, "inner"
    )
    previous_fields_df = fields_df.filter(isnotnull("newer")).withColumn(
        "schema_version", col("newer")
    )
    return diff_fields(
        previous_fields_df, fields_df.filter(isnotnull("older")), version_keys
    )


def find_unknown_fields(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Find top-level fields in well-formed messages that the topic's schema does not declare."""
    declared_fields = map_from_arrays(
        lit([topic.broker_topic for topic in topics]),
        lit([topic.schema.names for topic in topics]),
    )
    unknown_fields = array_except(
        json_object_keys("raw_json"), declared_fields[col("topic")]
    )
    # Append a null field name to each message to compute the topic totals in the same pass.
    field_name = explode(array_append(unknown_fields, lit(None).cast("string")))
    counts_df = materialize(
        parse_messages(filter_by_topics(messages, *topics), StructType())
        .filter("well_formed")
        .select("topic", "kafka_timestamp", field_name.alias("field_name"))
        .groupBy("topic", "field_name")
        .agg(
            count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    totals_df = counts_df.filter(isnull("field_name")).select(
        "topic", col("messages").alias("total")
    )
    return lookup_join(
        counts_df.filter(isnotnull("field_name")), totals_df, "topic"
    ).select(
        *counts_df.columns, (col("messages") / col("total")).alias("message_share")
    )
