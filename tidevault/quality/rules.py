"""Evaluate data quality rules, from a DataFrame or declared in specs, against named tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from tidevault.functions.hashing import to_canonical_string, pack_text
from tidevault.functions.money import sum_where
from tidevault.operators.frames import create_local_df, schema_of, union_all
from tidevault.plans.specs import CheckType, Link, Rule, Severity

type Tables = Mapping[str, DataFrame]

_ROW_COUNT_CHECKS = (CheckType.ROW_COUNT_MIN, CheckType.ROW_COUNT_MAX)
_RATE_CHECKS = (CheckType.NULL_RATE, CheckType.REFERENTIAL_INTEGRITY)


class Outcome(StrEnum):
    PASS = "PASS"
    FAIL = "FAIL"
    SKIPPED = "SKIPPED"


class TableRule(NamedTuple):
    """A declared rule and the table it applies to."""

    table_name: str
    rule: Rule
    topic: str | None = None


class MetricKey(NamedTuple):
    """Identifies a rule's metric. Rules that differ only in threshold or severity share a key."""

    check_type: str
    table_name: str
    column_name: str | None
    ref_table: str | None
    ref_column: str | None

    def is_measurable(self, tables: Tables) -> bool:
        def column_exists(table: str | None, column: str | None) -> bool:
            return table in tables and column in tables[table].columns

        if self.check_type in _ROW_COUNT_CHECKS:
            return self.table_name in tables
        if self.is_reference and not column_exists(self.ref_table, self.ref_column):
            return False
        return self.check_type in _RATE_CHECKS and column_exists(
            self.table_name, self.column_name
        )

    @property
    def is_reference(self) -> bool:
        return self.check_type == CheckType.REFERENTIAL_INTEGRITY


# Returns the ``COUNT_TYPES`` counts for each metric that can be computed on the tables.
type Measure = Callable[[Iterable[MetricKey], Tables], dict[MetricKey, dict[str, int]]]

_METRIC_KEY_TYPES = dict.fromkeys(MetricKey._fields, StringType())
COUNT_TYPES = dict.fromkeys(("row_count", "null_count", "violations"), LongType())
_MEASUREMENT_SCHEMA = schema_of(_subject=schema_of(**_METRIC_KEY_TYPES), **COUNT_TYPES)
_MEASURED_RULE_SCHEMA = schema_of(
    topic=StringType(),
    **_METRIC_KEY_TYPES,
    threshold=DoubleType(),
    severity=StringType(),
    **COUNT_TYPES,
)


def build_link_rules(link: Link) -> list[Rule]:
    """Build a referential integrity rule for each of a link's hub references."""
    return [
        Rule(
            CheckType.REFERENTIAL_INTEGRITY,
            reference.max_orphan_rate,
            reference.hash_key,
            reference.severity,
            ref_table=reference.hub.table,
            ref_column=reference.hub.hash_key,
        )
        for reference in link.references
    ]


def meets_threshold() -> Column:
    """Return a boolean column that compares ``actual`` to ``threshold`` based on ``check_type``.

    Row counts are compared to the integer part of the threshold. Unknown check types pass.
    """
    check_type = col("check_type")
    actual = col("actual")
    threshold = col("threshold")
    truncated_threshold = nanvl(threshold - threshold % 1, threshold)
    return (
        when(check_type.isin(*_RATE_CHECKS), actual <= threshold)
        .when(check_type == CheckType.ROW_COUNT_MIN, actual >= truncated_threshold)
        .when(check_type == CheckType.ROW_COUNT_MAX, actual <= truncated_threshold)
        .otherwise(True)
    )


def evaluate(
    rules: DataFrame, tables: Tables, measure: Measure | None = None
) -> DataFrame:
    """Evaluate rules, adding ``actual``, ``outcome``, ``passed`` and the underlying counts.

    The threshold defaults to 0 and the severity to WARNING. A rule with an unknown check type, or
    on a table or column that doesn't exist, is SKIPPED: it neither passes nor fails. Rates over an
    empty table are 0.

    Regardless of the number of rules, each table is scanned once for all its row counts and null
    rates, and all referential integrity checks share one shuffle. Pass ``measure`` to override how
    the counts are computed.
    """
    keyed_rules = rules.withColumn("_subject", _resolve_metric_key(tables))
    # Collect the metric keys to build the query plan. The tables' columns bound their number.
    keys_df = keyed_rules.filter(isnotnull("_subject")).select("_subject.*").distinct()
    metrics = (measure or _measure)(map(MetricKey._make, keys_df.collect()), tables)
    records = [{"_subject": key._asdict(), **counts} for key, counts in metrics.items()]
    metrics_df = create_local_df(rules.sparkSession, records, _MEASUREMENT_SCHEMA)
    return _with_outcome(
        keyed_rules.join(metrics_df, "_subject", "left").drop("_subject")
    )


def evaluate_declared_rules(
    spark: SparkSession,
    rules: Iterable[TableRule],
    tables: Tables,
    measure: Measure | None = None,
) -> DataFrame:
    """Evaluate rules declared in specs, with the same semantics as ``evaluate``."""
    records = [table_rule._asdict() | asdict(table_rule.rule) for table_rule in rules]
    metric_keys = [
        MetricKey._make(map(record.get, MetricKey._fields)) for record in records
    ]
    metrics = (measure or _measure)(metric_keys, tables)
    for record, key in zip(records, metric_keys, strict=True):
        record.update(metrics.get(key, {}))
    return _with_outcome(create_local_df(spark, records, _MEASURED_RULE_SCHEMA))


def _resolve_metric_key(tables: Tables) -> Column:
    """Build a rule's metric key as a struct, nulling the fields its check type doesn't use.

    The key is null if the check type or a required table or column is unknown.
    """
    columns = [
        f"{table}\n{column}" for table, df in tables.items() for column in df.columns
    ]
    check_type = col("check_type")
    is_rate = check_type.isin(*_RATE_CHECKS)
    is_reference = check_type == CheckType.REFERENTIAL_INTEGRITY
    is_measurable = (
        check_type.isin(*CheckType)
        & col("table_name").isin(*tables)
        & (~is_rate | concat("table_name", lit("\n"), "column_name").isin(columns))
        & (~is_reference | concat("ref_table", lit("\n"), "ref_column").isin(columns))
    )
    conditions = {
        "column_name": is_rate,
        "ref_table": is_reference,
        "ref_column": is_reference,
    }
    fields = [
        when(is_used, col(name)).alias(name) for name, is_used in conditions.items()
    ]
    return when(is_measurable, struct("check_type", "table_name", *fields))


def _with_outcome(measured_rules: DataFrame) -> DataFrame:
    rate = try_divide("violations", "row_count")
    actual = when(col("check_type").isin(*_RATE_CHECKS), rate).otherwise(
        col("row_count")
    )
    defaults = {
        "threshold": zeroifnull("threshold"),
        "severity": coalesce("severity", lit(Severity.WARNING)),
        "actual": zeroifnull(actual),
    }
    passed = col("passed")
    outcome = (
        when(passed, Outcome.PASS)
        .when(~passed, Outcome.FAIL)
        .otherwise(Outcome.SKIPPED)
    )
    return (
        measured_rules.withColumns(defaults)
        .withColumn("passed", when(isnotnull("row_count"), meets_threshold()))
        .withColumn("outcome", outcome)
    )


def _measure(
    named: Iterable[MetricKey], tables: Tables
) -> dict[MetricKey, dict[str, int]]:
    """Compute the counts for all measurable metrics in a single query, with one row per metric."""
    metrics = {
        key: dict.fromkeys(COUNT_TYPES, 0) for key in named if key.is_measurable(tables)
    }
    keys_by_id = dict(enumerate(metrics))
    count_dfs = []
    if reference_keys := {i: key for i, key in keys_by_id.items() if key.is_reference}:
        count_dfs.append(_count_orphans(reference_keys, tables))
    if other_keys := {i: key for i, key in keys_by_id.items() if not key.is_reference}:
        count_dfs.append(_count_nulls(other_keys, tables))
    for row in union_all(count_dfs).collect() if count_dfs else []:
        metrics[keys_by_id[row.number]] = {name: row[name] for name in COUNT_TYPES}
    return metrics


def _count_nulls(keys_by_id: Mapping[int, MetricKey], tables: Tables) -> DataFrame:
    """Compute row counts and null counts with one aggregation per table."""

    def build_agg(metric_id: int, key: MetricKey) -> Column:
        is_null = (
            isnull(key.column_name) if key.check_type in _RATE_CHECKS else lit(False)
        )
        return struct(
            lit(metric_id).alias("number"), count_if(is_null).alias("null_count")
        )

    count_dfs = []
    for name, df in tables.items():
        if aggs := [
            build_agg(i, key) for i, key in keys_by_id.items() if key.table_name == name
        ]:
            count_dfs.append(
                df.agg(count("*").alias("row_count"), array(aggs).alias("own"))
            )
    counts_df = union_all(count_dfs).select("row_count", inline("own"))
    return counts_df.withColumn("violations", col("null_count"))


def _count_orphans(keys_by_id: Mapping[int, MetricKey], tables: Tables) -> DataFrame:
    """Count rows whose foreign key is null or missing from the referenced table.

    Both sides are unioned and grouped by key instead of joined, so partial aggregation reduces a
    hot key to one row per task. Hash keys are shuffled as binary.
    """

    def select_values(
        metric_id: int, table: str, column: str, is_target: bool
    ) -> DataFrame:
        df = tables[table]
        value, is_packed = pack_text(to_canonical_string(df.schema[column]))
        values_df = df.select(lit(metric_id), is_packed, value, lit(is_target))
        return values_df.toDF("number", "is_packed", "value", "is_target")

    value_dfs = []
    for metric_id, key in keys_by_id.items():
        value_dfs.append(
            select_values(metric_id, key.table_name, key.column_name, is_target=False)
        )
        value_dfs.append(
            select_values(metric_id, key.ref_table, key.ref_column, is_target=True)
        )
    is_null = isnull("value")
    return (
        union_all(value_dfs)
        .groupBy("number", "is_packed", "value")
        .agg(
            count_if(~col("is_target")).alias("rows"),
            bool_or("is_target").alias("found"),
        )
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(is_null, "rows").alias("null_count"),
            sum_where(is_null | ~col("found"), "rows").alias("violations"),
        )
    )
