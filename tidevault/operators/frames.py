"""Helpers for creating, combining, caching and materializing DataFrames."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, count_if, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from tidevault.functions.text import quoted
from tidevault.session import create_scratch_path

PARQUET_OPTIONS = {
    # Codes and statuses fit a small dictionary. Hashes, ids and timestamps are high-cardinality, so
    # Parquet should fall back to delta encoding early, which requires the v2 writer.
    "parquet.dictionary.page.size": str(64 * 1024),
    "parquet.writer.version": "v2",
    # Vault data is mostly hex strings. Zstandard halves their size; Snappy does not compress them.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def schema_of(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order. Does not require a SparkSession."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small config or metadata DataFrame via Arrow, avoiding Python workers."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).limit(0).select(), schema)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns, filling missing ones with null."""
    existing_columns = set(rows.columns)
    casts = []
    for field in schema:
        name = quoted(field.name)
        value = name if field.name in existing_columns else "NULL"
        casts.append(f"CAST({value} AS {field.dataType.simpleString()}) AS {name}")
    return rows.selectExpr(*casts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It cannot
    inline generator output, so the expression is wrapped in a single-element array and exploded.
    """
    return rows.select("*", explode(array(expr)).alias(name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_counted(
    rows: DataFrame, folder: str, *aggregates: Column, partition_by: str | None = None
) -> list:
    """Write a new Parquet directory and return the row count followed by the given aggregates.

    Metrics are observed in the write stage, where retried tasks are counted only once.
    """
    metric_exprs = [
        expr.alias(str(i)) for i, expr in enumerate([count("*"), *aggregates])
    ]
    observation = Observation()
    observed_df = rows.observe(observation, *metric_exprs)
    observed_df.write.options(**PARQUET_OPTIONS).parquet(
        folder, partitionBy=partition_by
    )
    metrics = observation.get
    return [metrics[str(i)] for i in range(len(metric_exprs))]


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the row count and the given aggregates."""
    spark = rows.sparkSession
    scratch_path = create_scratch_path(spark, "rows")
    metrics = write_counted(rows, scratch_path, *aggregates)
    return spark.read.schema(rows.schema).parquet(scratch_path), metrics


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows matching ``where`` (all rows by default)."""
    materialized_df, counts = materialize_with_metrics(
        rows, *([] if where is None else [count_if(where)])
    )
    return materialized_df, counts[-1]


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The result survives executor loss, and downstream joins are planned using its actual size.
    """
    return materialize_with_count(rows)[0]
