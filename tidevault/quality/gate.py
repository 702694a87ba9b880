"""Publish typed events in batches, quarantining any batch that fails a critical rule.

A batch consists of the events that arrived in one Kafka partition on one UTC day.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tidevault.audit.run import JobRun
from tidevault.concurrency import run_in_parallel
from tidevault.functions.times import utc_day
from tidevault.operators.frames import materialize_with_count, union_all
from tidevault.operators.joins import broadcast_if_small, lookup_join
from tidevault.plans.specs import CheckType, Severity, Topic
from tidevault.quality.rules import meets_threshold
from tidevault.sources.lakehouse import Layer

BATCH_KEYS = ("kafka_partition", "arrival_date")

_MEASUREMENT_TYPE = (
    "struct<check_type: string, column_name: string, threshold: double, actual: double>"
)


def evaluate_batches(topic: Topic, events_df: DataFrame) -> DataFrame:
    """Return one check result per batch and critical rule, along with the batch's counts.

    Referential integrity rules are skipped, since the referenced key may be in any other batch.
    A topic without critical rules gets one passing row per batch, with a null ``check_type``.
    """
    measurements = []
    for rule in topic.rules:
        if rule.severity != Severity.CRITICAL or rule.ref_table:
            continue
        actual = count("*")
        if rule.check_type == CheckType.NULL_RATE:
            actual = count_if(isnull(rule.column_name)) / actual
        rule_fields = map(lit, (rule.check_type, rule.column_name, rule.threshold))
        measurements.append(struct(*rule_fields, actual).cast(_MEASUREMENT_TYPE))
    return (
        _with_arrival_date(events_df)
        .groupBy(*BATCH_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(topic.key) if topic.key else lit(False)).alias("null_ids"),
            array(measurements).cast(f"array<{_MEASUREMENT_TYPE}>").alias("readings"),
        )
        .select(
            lit(topic.entity_name).alias("entity"),
            lit(topic.name).alias("topic"),
            concat_ws("/", lit(topic.event_table), *BATCH_KEYS).alias("table_name"),
            lit(Severity.CRITICAL).alias("severity"),
            *BATCH_KEYS,
            "row_count",
            "null_ids",
            inline_outer("readings"),
        )
        .withColumn("passed", meets_threshold())
    )


def publish_valid_batches(
    run: JobRun, events_by_topic: Mapping[Topic, DataFrame]
) -> DataFrame:
    """Overwrite each entity's published and quarantine tables, and return a per-batch summary.

    ``rows_published`` and ``rows_held`` are counted by reading back the written tables.
    """
    lakehouse = run.lakehouse
    evaluated_df = union_all(
        evaluate_batches(*item) for item in events_by_topic.items()
    )
    results_df, failure_count = materialize_with_count(
        evaluated_df, where=~col("passed")
    )
    run.record_check_results(
        Layer.PUBLISHED, results_df.filter(isnotnull("check_type"))
    )

    def write_batches(destination: tuple[Topic, Layer]) -> DataFrame:
        topic, layer = destination
        is_quarantine = layer is Layer.QUARANTINE
        table = lakehouse.table(layer, topic.event_table)
        failed_df = results_df.filter(
            (col("entity") == topic.entity_name) & ~col("passed")
        )
        failed_df = broadcast_if_small(failed_df.select(*BATCH_KEYS), failure_count)
        how = "left_semi" if is_quarantine else "left_anti"
        with run.step(layer, table.name, topic.event_table, topic=topic.name) as step:
            output_df = lookup_join(
                _with_arrival_date(events_by_topic[topic]), failed_df, BATCH_KEYS, how
            )
            step.records_inserted = table.replace(output_df)
        return table.read().select(
            lit(topic.entity_name).alias("entity"),
            *BATCH_KEYS,
            lit(is_quarantine).alias("is_held"),
        )

    destinations = [
        (t, layer)
        for t in events_by_topic
        for layer in (Layer.PUBLISHED, Layer.QUARANTINE)
    ]
    written_dfs = run_in_parallel(lakehouse.spark, write_batches, destinations)
    return (
        union_all([results_df, *written_dfs])
        .groupBy("entity", *BATCH_KEYS)
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("null_ids").alias("null_ids"),
            bool_and("passed").alias("published"),
            count_if(~col("is_held")).alias("rows_published"),
            count_if("is_held").alias("rows_held"),
        )
    )


def _with_arrival_date(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn("arrival_date", utc_day("kafka_timestamp"))
