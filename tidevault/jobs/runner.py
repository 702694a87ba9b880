"""Single entry point for running jobs from a scheduler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidevault.audit.run import JobRun
from tidevault.concurrency import DEFAULT_WORKERS
from tidevault.ingestion.extracts import read_lines
from tidevault.jobs import bronze, flatten, gold, live, maintenance, screening, vault
from tidevault.plans import insurer
from tidevault.plans.specs import Model
from tidevault.sources.broker import BronzeTables, MessageSource
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse
from tidevault.streaming import vault as streamed_vault

ALL_LAYERS = "kafka_to_gold"


@dataclass(frozen=True)
class JobOptions:
    """Job configuration, excluding the target lakehouse.

    Attributes:
        model: the topics and gold tables to build.
        broker: the bronze job's message source. Downstream jobs read only the preceding layer.
        history: a directory with each topic's historical events as ``ENTITY_events.parquet``.
        extracts: a directory with each topic's CSV extracts as ``TOPIC/*.csv``.
        replay: rebuild the flatten tables from all of bronze.
        incremental: load the vault only from messages flattened since the last incremental run,
            and evaluate quality checks from the new rows and the stored counts for earlier rows.
        rules: a quality rules table for the flatten and vault jobs, overriding the model's rules.
        workers: the number of vault tables to merge concurrently.
        run_type, job_id, job_run_id, stop_on_critical: see ``JobRun``.
    """

    model: Model = insurer.MODEL
    broker: MessageSource | None = None
    history: str | None = None
    extracts: str | None = None
    replay: bool = False
    incremental: bool = False
    rules: DataFrame | None = None
    workers: int = DEFAULT_WORKERS
    run_type: str = "SCHEDULED"
    job_id: str | None = None
    job_run_id: str | None = None
    stop_on_critical: bool = False


def _run_bronze(run: JobRun, options: JobOptions) -> None:
    """Ingest the topics' pending messages into bronze, unmodified."""
    bronze.land_topics(run, options.model.topics, options.broker)


def _run_flatten(run: JobRun, options: JobOptions) -> None:
    """Parse bronze messages into typed tables, record schema drift and run quality checks."""
    flatten.flatten_topics(
        run, options.model.topics, replay=options.replay, rules=options.rules
    )


def _load_vault(run: JobRun, options: JobOptions) -> None:
    """Merge the typed tables into hubs, satellites and links, and check references."""
    vault.load_topics(
        run,
        options.model.vault_topics,
        incremental=options.incremental,
        rules=options.rules,
        workers=options.workers,
    )


def _build_gold(run: JobRun, options: JobOptions) -> None:
    """Rebuild the dimensions and facts from the vault."""
    gold.build_gold(run, options.model)


def _import_history(run: JobRun, options: JobOptions) -> None:
    """Seed the typed tables with historical events that the broker no longer retains."""
    dataset = Dataset(run.lakehouse.spark, options.history)
    paths = {topic: dataset.path(topic.event_table) for topic in options.model.topics}
    flatten.import_history(run, paths)


def _load_extracts(run: JobRun, options: JobOptions) -> None:
    """Load CSV extracts of master data into the vault and quarantine rejected lines."""
    lines_df = read_lines(run.lakehouse.spark, options.extracts)
    vault.load_extracts(run, lines_df, options.model.vault_topics, options.extracts)


def _stream_vault(run: JobRun, options: JobOptions) -> None:
    """Stream bronze messages directly into the vault, bypassing the typed tables."""
    bronze_tables = BronzeTables(run.lakehouse)
    streamed_vault.stream_messages_into_vault(
        run, options.model.vault_topics, bronze_tables
    )


def _update_live_tables(run: JobRun, _: JobOptions) -> None:
    """Update alerts, totals and the other live tables from bronze messages."""
    live.update_live_tables(run)


def _quarantine_messages(run: JobRun, options: JobOptions) -> None:
    """Quarantine malformed messages so that producers can fix and resend them."""
    screening.quarantine_landed(run, options.model.topics)


def _publish_batches(run: JobRun, options: JobOptions) -> None:
    """Publish only the daily batches that pass the critical quality rules."""
    screening.publish_flattened(run, options.model.topics)


def _run_compaction(run: JobRun, _: JobOptions) -> None:
    """Compact small directories left by merges and streams. No other job may be running."""
    maintenance.compact_tables(run)


_JOBS: dict[str, Callable[[JobRun, JobOptions], None]] = {
    bronze.NAME: _run_bronze,
    flatten.NAME: _run_flatten,
    vault.NAME: _load_vault,
    gold.NAME: _build_gold,
    flatten.HISTORY_NAME: _import_history,
    vault.EXTRACTS_NAME: _load_extracts,
    streamed_vault.NAME: _stream_vault,
    live.NAME: _update_live_tables,
    screening.QUARANTINE_NAME: _quarantine_messages,
    screening.PUBLISH_NAME: _publish_batches,
    maintenance.NAME: _run_compaction,
}
# The required input option for each job that reads from outside the lakehouse.
_REQUIRED_INPUTS = {
    bronze.NAME: "broker",
    flatten.HISTORY_NAME: "history",
    vault.EXTRACTS_NAME: "extracts",
}

JOB_DESCRIPTIONS = {name: job.__doc__ for name, job in _JOBS.items()} | {
    ALL_LAYERS: "Run the four layers in order, from the broker to the star schema."
}


def run_job(
    spark: SparkSession,
    job_name: str,
    catalog: str,
    env: str,
    base_location: str,
    options: JobOptions | None = None,
) -> list[JobRun]:
    """Run a single job, or all layer jobs in order, each with its own run ID.

    A failure is recorded and re-raised, so downstream layers don't run.
    """
    options = options or JobOptions()
    names = _resolve_job_names(job_name)
    for name in names:
        if name in _REQUIRED_INPUTS and not getattr(options, _REQUIRED_INPUTS[name]):
            raise ValueError(f"{name} has no {_REQUIRED_INPUTS[name]} to read from")
    lakehouse = Lakehouse(spark, catalog, env, base_location)
    runs = []
    for name in names:
        with JobRun(
            lakehouse,
            name,
            run_type=options.run_type,
            job_id=options.job_id,
            job_run_id=options.job_run_id,
            stop_on_critical=options.stop_on_critical,
            incremental=options.incremental,
        ) as run:
            _JOBS[name](run, options)
        runs.append(run)
    return runs


def _resolve_job_names(job_name: str) -> tuple[str, ...]:
    if job_name == ALL_LAYERS:
        return (bronze.NAME, flatten.NAME, vault.NAME, gold.NAME)
    if job_name not in _JOBS:
        raise ValueError(
            f"unknown job {job_name!r}; choose from {', '.join(JOB_DESCRIPTIONS)}"
        )
    return (job_name,)
