"""Audit queries over the ``run_reports`` and ``check_readings`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidevault.audit import health, records
from tidevault.audit.run import AuditTables
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse


def audit_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append job step reports to a new run audit table and return the table."""
    return _append_and_read(
        records.RUNS_TABLE, records.run_records(_read_run_reports(spark, data_dir))
    )


def audit_check_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append check results with their pass/fail status to a new check audit table and return it."""
    return _append_and_read(
        records.CHECKS_TABLE,
        records.build_check_records(_read_check_results(spark, data_dir)),
    )


def run_health_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed runs, durations and inserted rows by catalog, job and month."""
    return health.summarize_monthly_health(_read_run_reports(spark, data_dir))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of failed runs and the job's time to recovery."""
    return health.find_outages(_read_run_reports(spark, data_dir))


def check_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each check's failures, regressions and the start of any ongoing failure streak."""
    return health.summarize_check_history(_read_check_results(spark, data_dir))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tables downstream of each source for impact analysis."""
    return health.build_lineage(_read_run_reports(spark, data_dir))


def _read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("run_reports", records.REPORT_SCHEMA)


def _read_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("check_readings")


def _append_and_read(table: str, df: DataFrame) -> DataFrame:
    audit = AuditTables(Lakehouse.scratch(df.sparkSession))
    audit.append(table, df)
    return audit.read_complete(table)
