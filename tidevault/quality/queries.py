"""Data quality checks and diagnostics over a directory of exported event tables.

Functions that record check results write them to a new lakehouse in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col

from tidevault.audit.run import JobRun
from tidevault.jobs.vault import check_references
from tidevault.plans.insurer import TOPICS
from tidevault.plans.specs import ARRIVAL_ORDER, Severity, Topic
from tidevault.quality import references
from tidevault.quality.gate import publish_valid_batches
from tidevault.quality.profile import profile_columns
from tidevault.quality.rules import TableRule, evaluate, evaluate_declared_rules
from tidevault.quality.timeliness import arrival_lag_percentiles
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.vault.feeds import build_event_feeds
from tidevault.vault.loading import load_tables


def dq_flatten_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each topic's declared rules. ``table_ok`` is true if no critical rule failed."""
    rules = [
        TableRule(topic.event_table, rule, topic.name)
        for topic in TOPICS
        for rule in topic.rules
    ]
    is_non_blocking = col("passed") | (col("severity") != Severity.CRITICAL)
    return _record_results(
        evaluate_declared_rules(spark, rules, _load_event_tables(spark, data_dir))
    ).select(
        "table_name",
        "check_type",
        "column_name",
        "severity",
        "threshold",
        "actual",
        "passed",
        bool_and(is_non_blocking)
        .over(Window.partitionBy("table_name"))
        .alias("table_ok"),
    )


def dq_rule_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in the ``quality_rules`` table against the event tables.

    A rule that can't be evaluated is marked SKIPPED, and the remaining rules still run.
    """
    rules_df = Dataset(spark, data_dir).read("quality_rules")
    return _record_results(
        evaluate(rules_df, _load_event_tables(spark, data_dir))
    ).select(
        "rule_id",
        "table_name",
        "check_type",
        "threshold",
        "severity",
        "actual",
        "outcome",
    )


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the links and their referenced hubs, and check each reference for orphans.

    A null reference counts as an orphan. Some orphans are tolerated, since events can arrive out
    of order across topics.
    """
    lakehouse = Lakehouse.scratch(spark)
    feeds = build_event_feeds(_events(spark, data_dir))
    links = [link for topic in TOPICS for link in topic.entity.links]
    hubs = {reference.hub for link in links for reference in link.references}
    load_tables(lakehouse, feeds, [*links, *hubs])
    with JobRun(lakehouse, "reference_checks") as run:
        results_df = check_references(run, feeds)
    return results_df.select(
        "table_name",
        "column_name",
        col("row_count").alias("link_rows"),
        col("violations").alias("orphans"),
        col("null_count").alias("null_refs"),
        col("actual").alias("orphan_rate"),
        "severity",
        "passed",
    )


def dq_critical_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily batches that pass the critical rules and quarantine the rest."""
    with JobRun(Lakehouse.scratch(spark), "critical_gate") as run:
        return publish_valid_batches(run, _events(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, distinguishing misspelled ids from ids that never arrived."""
    return references.find_orphan_keys(_events(spark, data_dir))


def dq_reference_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late referenced keys arrive, to help tune the orphan rate threshold."""
    return references.compute_reference_lag(_events(spark, data_dir))


def approx_hot_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the policy, customer and agent ids that make up at least 1% of a foreign key column.

    These hot keys would cause data skew in a regular join or window.
    """
    return references.find_hot_references(_events(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the lag between event time and arrival time.

    Use them to decide how long to wait for late data before treating a period as complete.
    """
    return arrival_lag_percentiles(_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload column of the event tables.

    Use the null rates, distinct counts and lengths to set data quality thresholds.
    """
    tables = _load_event_tables(spark, data_dir)
    return profile_columns(
        {name: df.drop(*ARRIVAL_ORDER) for name, df in tables.items()}
    )


def _events(spark: SparkSession, data_dir: str) -> dict[Topic, DataFrame]:
    return Dataset(spark, data_dir).events_by_topic(*TOPICS)


def _load_event_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {topic.event_table: df for topic, df in _events(spark, data_dir).items()}


def _record_results(results_df: DataFrame) -> DataFrame:
    with JobRun(Lakehouse.scratch(results_df.sparkSession), "quality_rules") as run:
        run.record_check_results(Layer.FLATTEN, results_df)
    return results_df
