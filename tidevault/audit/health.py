"""Reports on job health and data quality check results over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    split,
    struct,
    trim,
    when,
    zeroifnull,
)

from tidevault.audit.records import FAILED, SUCCESS
from tidevault.functions.times import seconds_between, utc_month
from tidevault.operators.frames import materialize
from tidevault.operators.graph import shortest_paths
from tidevault.operators.ordered import OrderedGroups, previous, running_sum
from tidevault.operators.statistics import exact_median
from tidevault.quality.rules import meets_threshold

_JOB_KEYS = ("catalog_name", "job_name")
_CHECK_KEYS = ("table_name", "column_name", "check_type")
_CHECK_RESULT_ORDER = ("checked_at", "run_id", "actual", "threshold")


def summarize_runs(reports: DataFrame) -> DataFrame:
    """Aggregate step reports into one row per run, marking the run failed if any step failed."""
    return reports.groupBy(*_JOB_KEYS, "run_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        bool_or(col("status") == FAILED).alias("failed"),
        F.sum(zeroifnull("records_inserted")).alias("records_inserted"),
    )


def summarize_monthly_health(reports: DataFrame) -> DataFrame:
    """Aggregate run counts, failures, inserted rows and durations by catalog, job and month."""
    group_keys = [*_JOB_KEYS, "run_month"]
    runs = materialize(
        summarize_runs(reports.distinct()).select(
            *_JOB_KEYS,
            utc_month("start_time").alias("run_month"),
            "failed",
            "records_inserted",
            seconds_between("start_time", "end_time").alias("secs"),
        )
    )
    totals = runs.groupBy(group_keys).agg(
        count("*").alias("runs"),
        count_if("failed").alias("failed_runs"),
        F.sum("records_inserted").alias("records_inserted"),
        F.max("secs").alias("max_secs"),
    )
    medians = exact_median(runs, group_keys, "secs").withColumnRenamed(
        "median", "median_secs"
    )
    return totals.join(medians, group_keys).select(
        *group_keys,
        "runs",
        "failed_runs",
        "records_inserted",
        "median_secs",
        "max_secs",
    )


def find_outages(reports: DataFrame) -> DataFrame:
    """Find each job's streaks of failed runs and the end time of the next successful run."""
    sort_keys = ("start_time", "run_id")
    failed = col("failed")
    success_flag = (~failed).cast("int")
    runs = OrderedGroups.of(reports, _JOB_KEYS, sort_keys).scan(
        summarize_runs(reports), successes=running_sum(success_flag)
    )
    # Gaps and islands: a failure streak and its recovery run share the same prior success count.
    streaks = runs.groupBy(*_JOB_KEYS, col("successes") - success_flag).agg(
        F.min(struct(*sort_keys)).alias("first"),
        count_if(failed).alias("failed_runs"),
        F.max(when(~failed, col("end_time"))).alias("recovered_at"),
    )
    return streaks.filter(col("failed_runs") > 0).select(
        *_JOB_KEYS,
        col("first.run_id").alias("first_run_id"),
        col("first.start_time").alias("started_at"),
        "failed_runs",
        "recovered_at",
        seconds_between("first.start_time", "recovered_at").alias("outage_secs"),
    )


def summarize_check_history(check_results: DataFrame) -> DataFrame:
    """Summarize each check's failures, regressions and the start of any ongoing failure streak."""
    evaluated = check_results.distinct().select(
        *_CHECK_KEYS, *_CHECK_RESULT_ORDER, meets_threshold().alias("passed")
    )
    history = OrderedGroups.of(check_results, _CHECK_KEYS, _CHECK_RESULT_ORDER).scan(
        evaluated, passed_before=previous("passed")
    )
    failed = ~col("passed")
    is_streak_start = failed & coalesce("passed_before", lit(True))
    latest_result = F.max(struct(*_CHECK_RESULT_ORDER, "passed"))
    latest_streak_start = F.max(when(is_streak_start, col("checked_at")))
    return history.groupBy(*_CHECK_KEYS).agg(
        count("*").alias("readings"),
        count_if(failed).alias("failures"),
        count_if(failed & col("passed_before")).alias("regressions"),
        latest_result["actual"].alias("last_actual"),
        latest_result["passed"].alias("last_passed"),
        when(~latest_result["passed"], latest_streak_start).alias("failing_since"),
    )


def build_lineage(reports: DataFrame) -> DataFrame:
    """Return each source's direct and transitive downstream tables with the minimum ``hops``."""
    edges = (
        reports.filter(col("status") == SUCCESS)
        .select(explode(split("source_table", ",")).alias("source"), "target_table")
        .select(trim("source").alias("src"), trim("target_table").alias("dst"))
        .filter((col("src") != "") & (col("dst") != ""))
    )
    return shortest_paths(edges).withColumnsRenamed(
        {"src": "upstream", "dst": "downstream"}
    )
