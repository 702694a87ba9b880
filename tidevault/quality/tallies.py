"""Maintain data quality metrics incrementally, without rescanning previously processed rows.

Each table has a tally table that stores the processed files, their row and null counts, and the
orphaned foreign keys. A check reads only new files, and looks up only their foreign keys and the
existing orphans. The resulting counts match those of a full table scan.

Files and counts are committed in one write, so a failed or repeated check never double-counts.
Counts are fully recomputed if a file is removed (by a replay or compaction) or if the table's rules
require different metrics. Keys must never be deleted from referenced tables; hubs guarantee this.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from tidevault.concurrency import run_in_parallel
from tidevault.functions.hashing import to_canonical_string
from tidevault.functions.money import sum_where
from tidevault.operators.frames import (
    create_local_df,
    materialize,
    schema_of,
    union_all,
)
from tidevault.operators.joins import filter_by_keys
from tidevault.plans.specs import CheckType
from tidevault.quality.rules import COUNT_TYPES, MetricKey, Tables
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.tables import Table

_FILES_SCHEMA = schema_of(file=StringType())
# Per metric (indexed by `number`): one row per orphaned key, and a null-orphan row for the rest.
_COUNTS_SCHEMA = schema_of(
    number=IntegerType(),
    orphan=StringType(),
    row_count=LongType(),
    null_count=LongType(),
)


def measure_growth(
    lakehouse: Lakehouse, layer: Layer, named: Iterable[MetricKey], tables: Tables
) -> dict[MetricKey, dict[str, int]]:
    """Compute metrics incrementally. The tables must be direct reads of a layer's Parquet files."""
    metrics_by_table = defaultdict(list)
    for metric in sorted(set(named), key=json.dumps):
        if metric.is_measurable(tables):
            metrics_by_table[metric.table_name].append(metric)

    def measure_table(table_name: str) -> dict[MetricKey, dict[str, int]]:
        metrics = metrics_by_table[table_name]
        digest = hashlib.sha256(json.dumps(metrics).encode()).hexdigest()[:12]
        tally_table = lakehouse.table(Layer.TALLY, f"{layer}_{table_name}_{digest}")
        _update_counts(tally_table, tables[table_name], metrics, tables)
        return _collect_totals(tally_table.read(), metrics)

    results = run_in_parallel(lakehouse.spark, measure_table, metrics_by_table)
    return {metric: counts for totals in results for metric, counts in totals.items()}


def _update_counts(
    tally_table: Table, df: DataFrame, metrics: Sequence[MetricKey], tables: Tables
) -> None:
    spark = df.sparkSession
    files = set(df.inputFiles())
    has_references = any(metric.is_reference for metric in metrics)
    processed_files = _get_processed_files(tally_table)
    if not processed_files or processed_files - files:
        partial_counts = [_per_row_counts(df, metrics)]
    elif processed_files == files and not has_references:
        return
    else:
        partial_counts = [
            tally_table.read().filter(isnull("file")).select(_COUNTS_SCHEMA.names)
        ]
        if new_files := [unquote(uri) for uri in sorted(files - processed_files)]:
            partial_counts.append(
                _per_row_counts(
                    spark.read.schema(df.schema).parquet(*new_files), metrics
                )
            )
    counts = _sum_counts(union_all(partial_counts))
    if has_references:
        counts = _resolve_orphans(materialize(counts), metrics, tables)
    files_df = create_local_df(spark, ({"file": uri} for uri in files), _FILES_SCHEMA)
    tally_table.replace(union_all([files_df, counts]))


def _get_processed_files(tally_table: Table) -> set[str]:
    """Collect the processed file URIs, no more than Spark lists to plan any scan of the table."""
    if not tally_table.exists():
        return set()
    return {row.file for row in tally_table.read().select("file").dropna().collect()}


def _per_row_counts(df: DataFrame, metrics: Sequence[MetricKey]) -> DataFrame:
    """Return each row's contribution to each metric. Every foreign key starts as an orphan."""

    def build_counts_struct(index: int, metric: MetricKey) -> Column:
        is_rate = metric.is_reference or metric.check_type == CheckType.NULL_RATE
        is_null = isnull(metric.column_name) if is_rate else lit(False)
        orphan = (
            to_canonical_string(df.schema[metric.column_name])
            if metric.is_reference
            else lit(None)
        )
        return struct(lit(index), orphan, lit(1), is_null).cast(_COUNTS_SCHEMA)

    return df.select(
        inline(array([build_counts_struct(*item) for item in enumerate(metrics)]))
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("row_count", "null_count")]
    return counts.groupBy("number", "orphan").agg(*sums)


def _resolve_orphans(
    counts: DataFrame, metrics: Sequence[MetricKey], tables: Tables
) -> DataFrame:
    """Merge orphans whose referenced key now exists into their metric's non-orphan counts."""
    join_keys = ["number", "orphan"]

    def select_ref_keys(index: int, metric: MetricKey) -> DataFrame:
        ref_df = tables[metric.ref_table]
        return ref_df.select(
            lit(index), to_canonical_string(ref_df.schema[metric.ref_column])
        ).toDF(*join_keys)

    ref_keys_df = union_all(
        select_ref_keys(i, metric)
        for i, metric in enumerate(metrics)
        if metric.is_reference
    )
    matched_df = (
        filter_by_keys(ref_keys_df, counts.select(join_keys).dropna())
        .distinct()
        .withColumn("found", lit(True))
    )
    unresolved_key = when(isnull("found"), col("orphan"))
    return _sum_counts(
        counts.join(matched_df, join_keys, "left").withColumn("orphan", unresolved_key)
    )


def _collect_totals(
    tally_df: DataFrame, metrics: Sequence[MetricKey]
) -> dict[MetricKey, dict[str, int]]:
    orphan_count = sum_where(isnotnull("orphan"), "row_count")
    totals_df = (
        tally_df.filter(isnull("file"))
        .groupBy("number")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            (F.sum("null_count") + orphan_count).alias("violations"),
        )
    )
    totals = {metric: dict.fromkeys(COUNT_TYPES, 0) for metric in metrics}
    for row in totals_df.collect():
        totals[metrics[row.number]] = {name: row[name] for name in COUNT_TYPES}
    return totals
