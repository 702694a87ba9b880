"""Column profiling to help define data quality rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    posexplode,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType, StringType

from tidevault.functions.hashing import comparable_text
from tidevault.functions.money import sum_where
from tidevault.operators.frames import create_local_df, schema_of, union_all

_COLUMN_SCHEMA = schema_of(
    table_no=IntegerType(),
    column_no=IntegerType(),
    table_name=StringType(),
    column_name=StringType(),
    is_text=BooleanType(),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and exact distinct counts per column, plus blanks and max length for strings.

    Each table is scanned once. Value counts are partially aggregated before the only large
    shuffle, so a heavily repeated value shuffles just one row per task.
    """
    column_keys = ["table_no", "column_no"]
    unpivoted_df = union_all(
        df.select(
            lit(table_no).alias("table_no"),
            posexplode(array(*map(comparable_text, df.schema))).alias(
                "column_no", "value"
            ),
        )
        for table_no, df in enumerate(tables.values())
    )
    stats_df = (
        unpivoted_df.groupBy(*column_keys, "value")
        .count()
        .groupBy(column_keys)
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(isnull("value"), "count").alias("null_count"),
            count("value").alias("distinct_count"),
            sum_where(trim("value") == "", "count").alias("blank_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    column_metadata = [
        {
            "table_no": table_no,
            "column_no": column_no,
            "table_name": table_name,
            "column_name": field.name,
            "is_text": isinstance(field.dataType, StringType),
        }
        for table_no, (table_name, df) in enumerate(tables.items())
        for column_no, field in enumerate(df.schema)
    ]
    return (
        create_local_df(unpivoted_df.sparkSession, column_metadata, _COLUMN_SCHEMA)
        .join(stats_df, column_keys, "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .select(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            coalesce(try_divide("null_count", "row_count"), lit(0.0)).alias(
                "null_rate"
            ),
            "distinct_count",
            when(col("is_text"), col("blank_count")).alias("blank_count"),
            when(col("is_text"), col("max_length")).alias("max_length"),
        )
    )
