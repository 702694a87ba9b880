"""Audit table schemas and conversion of step reports and check results into audit records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    greatest,
    isnotnull,
    lit,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tidevault.functions.text import null_if_empty, number_text
from tidevault.functions.times import seconds_between
from tidevault.operators.frames import conform_to_schema, schema_of
from tidevault.quality.rules import meets_threshold

RUNS_TABLE = "pipeline_runs"
CHECKS_TABLE = "dq_checks"
SCHEMA_CHANGES_TABLE = "schema_changes"

SUCCESS = "SUCCESS"
FAILED = "FAILED"
MAX_ERROR_LENGTH = 2000
ACTUAL_DECIMALS = 6

SCHEMAS = {
    RUNS_TABLE: schema_of(
        run_id=StringType(),
        job_name=StringType(),
        layer=StringType(),
        topic=StringType(),
        entity=StringType(),
        status=StringType(),
        start_time=TimestampType(),
        end_time=TimestampType(),
        duration_secs=DoubleType(),
        records_in=LongType(),
        records_inserted=LongType(),
        records_updated=LongType(),
        records_skipped=LongType(),
        source_table=StringType(),
        target_table=StringType(),
        run_type=StringType(),
        job_id=StringType(),
        job_run_id=StringType(),
        catalog_name=StringType(),
        env=StringType(),
        error_message=StringType(),
    ),
    CHECKS_TABLE: schema_of(
        run_id=StringType(),
        job_name=StringType(),
        layer=StringType(),
        topic=StringType(),
        table_name=StringType(),
        column_name=StringType(),
        check_type=StringType(),
        severity=StringType(),
        threshold=StringType(),
        actual=StringType(),
        passed=BooleanType(),
        checked_at=TimestampType(),
    ),
    SCHEMA_CHANGES_TABLE: schema_of(
        topic=StringType(),
        job_name=StringType(),
        detected_at=TimestampType(),
        schema_version=LongType(),
        change_type=StringType(),
        field_name=StringType(),
        old_type=StringType(),
        new_type=StringType(),
    ),
}

# Step report schema: the run record schema without its derived columns.
REPORT_SCHEMA = StructType(
    [
        field
        for field in SCHEMAS[RUNS_TABLE]
        if field.name not in ("duration_secs", "records_skipped")
    ]
)


def run_records(reports: DataFrame) -> DataFrame:
    """Add duration and skipped row count to step reports and truncate their error messages."""
    written_count = zeroifnull("records_inserted") + zeroifnull("records_updated")
    skipped_count = greatest(col("records_in") - written_count, lit(0))
    derived_columns = {
        "duration_secs": seconds_between("start_time", "end_time"),
        "records_skipped": when(isnotnull("records_in"), skipped_count),
        "error_message": null_if_empty(substring("error_message", 1, MAX_ERROR_LENGTH)),
    }
    return conform_to_schema(reports.withColumns(derived_columns), SCHEMAS[RUNS_TABLE])


def build_check_records(check_results: DataFrame) -> DataFrame:
    """Add ``passed`` to check results and format ``threshold`` and ``actual`` as strings.

    Checks are evaluated before rounding, so a rate displayed as ``0.0`` can still fail. An
    existing ``passed`` column is preserved.
    """
    derived_columns = {
        "passed": (
            col("passed") if "passed" in check_results.columns else meets_threshold()
        ),
        "threshold": number_text(col("threshold")),
        "actual": number_text(bround("actual", ACTUAL_DECIMALS)),
    }
    return conform_to_schema(
        check_results.withColumns(derived_columns), SCHEMAS[CHECKS_TABLE]
    )
