"""Job run tracking and audit logging."""

import logging
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tidevault.audit import records
from tidevault.functions.times import now
from tidevault.operators.frames import conform_to_schema, create_local_df
from tidevault.plans.specs import Severity
from tidevault.quality.rules import Measure, TableRule, evaluate_declared_rules
from tidevault.quality.tallies import measure_growth
from tidevault.sources.lakehouse import Lakehouse, Layer

log = logging.getLogger(__name__)

STEP_COUNTS = ("records_in", "records_rejected", "records_inserted", "records_updated")
_MAX_LOGGED_RESULTS = 100


class CriticalCheckError(RuntimeError):
    """Raised when a critical data quality rule does not pass and ``stop_on_critical`` is set."""


@dataclass
class Step:
    """Status and metrics for one job step. The code running the step sets the record counts."""

    layer: str | None
    target_table: str | None = None
    source_table: str | None = None
    topic: str | None = None
    entity: str | None = None
    status: str = records.SUCCESS
    start_time: datetime = field(default_factory=now)
    end_time: datetime | None = None
    records_in: int | None = None
    records_rejected: int | None = None
    records_inserted: int | None = None
    records_updated: int | None = None
    error_message: str | None = None


class AuditTables:
    """Reads and writes a lakehouse's audit tables, creating any that are missing.

    Audit logging must not fail the job, so write failures are logged and collected in
    ``warnings``.
    """

    def __init__(self, lakehouse: Lakehouse) -> None:
        self.warnings: list[str] = []
        self._tables = {name: lakehouse.audit_log(name) for name in records.SCHEMAS}
        for name, table in self._tables.items():
            with self._tolerating_failure(name):
                table.create_if_missing(records.SCHEMAS[name])

    def append(self, name: str, rows: DataFrame, *, made_here: bool = False) -> None:
        with self._tolerating_failure(name):
            self._tables[name].add(rows, made_here=made_here)

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def read_complete(self, name: str) -> DataFrame:
        """Read an audit table, raising if a failed audit write may have left records missing."""
        if self.warnings:
            raise RuntimeError(f"audit records were lost: {'; '.join(self.warnings)}")
        return self.read(name)

    @contextmanager
    def _tolerating_failure(self, name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            log.exception("could not write the audit table %s", name)
            self.warnings.append(f"{name}: {error}")


class JobRun:
    """Tracks a job run. Each step is recorded as it ends, so a killed run keeps its audit trail.

    Attributes:
        totals: ``STEP_COUNTS`` per entity, summed across its steps.
        check_results: results of the latest data quality check, one row per rule.

    Args:
        run_type: how the run was triggered: SCHEDULED, MANUAL or BACKFILL.
        job_id, job_run_id: the scheduler's IDs for the job and for this run.
        stop_on_critical: fail the job when a critical rule doesn't pass, after recording it.
        incremental: check the flatten and vault tables using the rows added since the last
            incremental run.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        job_name: str,
        *,
        run_type: str = "SCHEDULED",
        job_id: str | None = None,
        job_run_id: str | None = None,
        stop_on_critical: bool = False,
        incremental: bool = False,
    ) -> None:
        self.lakehouse = lakehouse
        self.job_name = job_name
        self.run_id = str(uuid.uuid4())
        self.started_at = now()
        self.audit = AuditTables(lakehouse)
        self.totals: dict[str, Counter] = defaultdict(Counter)
        self.check_results: DataFrame | None = None
        self._stop_on_critical = stop_on_critical
        self._incremental = incremental
        self._labels = {
            "run_id": self.run_id,
            "job_name": job_name,
            "run_type": run_type,
            "job_id": job_id,
            "job_run_id": job_run_id,
            "catalog_name": lakehouse.catalog,
            "env": lakehouse.env,
        }
        self._unwritten: list[Step] = []
        self._has_failed_step = False
        self._lock = threading.Lock()
        self._writing = threading.Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is not None and not self._has_failed_step:
            self._finish(Step(layer=None, start_time=self.started_at), error)

    @contextmanager
    def step(
        self,
        layer: Layer,
        target: str | None,
        source: str,
        *,
        topic: str | None = None,
        entity: str | None = None,
    ) -> Iterator[Step]:
        """Time a step and record its status. Exceptions are recorded and re-raised."""
        step = Step(layer, target, source, topic, entity)
        try:
            yield step
        except Exception as error:
            self._finish(step, error)
            raise
        self._finish(step)

    def run_records(self) -> DataFrame:
        """Return the step records written by this run."""
        return self.audit.read_complete(records.RUNS_TABLE).filter(
            col("run_id") == self.run_id
        )

    def check(self, layer: Layer, rules: Sequence[TableRule]) -> DataFrame:
        """Evaluate data quality rules on a layer's tables, then record and return the results."""
        table_names = {
            name for table, rule, _ in rules for name in (table, rule.ref_table) if name
        }
        tables = {
            name: self.lakehouse.table(layer, name) for name in sorted(table_names)
        }
        dfs = {name: table.read() for name, table in tables.items() if table.exists()}
        results_df = evaluate_declared_rules(
            self.lakehouse.spark, rules, dfs, self.measure_for(layer)
        )
        if rules:
            self.conclude(layer, results_df)
        return results_df

    def measure_for(self, layer: Layer) -> Measure | None:
        """Return the layer's incremental metrics function, or None to use full table scans."""
        is_incremental = self._incremental and layer in (Layer.FLATTEN, Layer.VAULT)
        return (
            partial(measure_growth, self.lakehouse, layer) if is_incremental else None
        )

    def conclude(self, layer: Layer, results_df: DataFrame) -> None:
        """Record a layer's check results and log the rules that did not pass.

        Raises ``CriticalCheckError`` if any of those is critical and ``stop_on_critical`` is set.
        """
        self.check_results = results_df
        qualified_name = concat(lit(f"{self.lakehouse.catalog}.{layer}."), "table_name")
        self.record_check_results(
            layer, results_df.withColumn("table_name", qualified_name)
        )
        failed_df = results_df.filter(~col("passed").eqNullSafe(True))
        sorted_df = failed_df.orderBy(
            col("severity") != Severity.CRITICAL, "table_name"
        )
        self._react_to(
            [result.asDict() for result in sorted_df.take(_MAX_LOGGED_RESULTS)]
        )

    def record_check_results(self, layer: Layer, results_df: DataFrame) -> None:
        self.audit.append(records.CHECKS_TABLE, self._check_records(layer, results_df))

    def record_schema_changes(self, changes_df: DataFrame) -> None:
        labelled_df = _with_literal_columns(
            changes_df, job_name=self.job_name, detected_at=now()
        )
        table = records.SCHEMA_CHANGES_TABLE
        self.audit.append(table, conform_to_schema(labelled_df, records.SCHEMAS[table]))

    def _check_records(self, layer: Layer, results_df: DataFrame) -> DataFrame:
        labels = {"run_id": self.run_id, "job_name": self.job_name, "layer": layer}
        return records.build_check_records(
            _with_literal_columns(results_df, **labels, checked_at=now())
        )

    def _finish(self, step: Step, error: BaseException | None = None) -> None:
        step.end_time = now()
        if error is not None:
            step.status, step.error_message = (
                records.FAILED,
                f"{type(error).__name__}: {error}",
            )
            self._has_failed_step = True
        level = logging.INFO if error is None else logging.ERROR
        log.log(
            level, "%s: %s %s", self.job_name, step.target_table or "run", step.status
        )
        with self._lock:
            self._unwritten.append(step)
            self.totals[step.entity].update(
                {key: getattr(step, key) or 0 for key in STEP_COUNTS}
            )
        self._write_steps()

    def _write_steps(self) -> None:
        """Flush pending step records to the audit table.

        Steps that finish during a write are batched into the next one. Each caller blocks until
        the write containing its step has finished.
        """
        with self._writing:
            with self._lock:
                steps, self._unwritten = self._unwritten, []
            if steps:
                reports = [asdict(step) | self._labels for step in steps]
                df = create_local_df(
                    self.lakehouse.spark, reports, records.REPORT_SCHEMA
                )
                self.audit.append(
                    records.RUNS_TABLE, records.run_records(df), made_here=True
                )

    def _react_to(self, failures: list[dict]) -> None:
        format_result = (
            "{severity} {check_type} on {table_name}: {outcome} at {actual}".format_map
        )
        for result in failures:
            log.warning("%s: %s", self.job_name, format_result(result))
        critical = [
            result for result in failures if result["severity"] == Severity.CRITICAL
        ]
        if critical and self._stop_on_critical:
            raise CriticalCheckError("; ".join(map(format_result, critical)))


def _with_literal_columns(rows: DataFrame, **values: object) -> DataFrame:
    return rows.withColumns({name: lit(value) for name, value in values.items()})
