"""Protect downstream consumers from malformed messages and batches that fail quality checks."""

from collections.abc import Sequence

from tidevault.audit.run import JobRun
from tidevault.ingestion.quarantine import quarantine_messages
from tidevault.plans.specs import Topic
from tidevault.quality.gate import publish_valid_batches
from tidevault.sources.broker import BronzeTables
from tidevault.sources.lakehouse import Layer

QUARANTINE_NAME = "bronze_to_quarantine"
PUBLISH_NAME = "flatten_to_published"


def quarantine_landed(run: JobRun, topics: Sequence[Topic]) -> None:
    """Copy bronze messages that can't be fully loaded to quarantine, with the failure reason."""
    bronze_tables = BronzeTables(run.lakehouse)
    with run.step(
        Layer.QUARANTINE, None, ",".join(map(bronze_tables.describe, topics))
    ) as step:
        step.target_table = quarantine_messages(
            run.lakehouse, bronze_tables.read(*topics), topics
        ).name


def publish_flattened(run: JobRun, topics: Sequence[Topic]) -> None:
    """Publish the flattened event batches that pass the quality gate, excluding raw payloads."""
    events_by_topic = {
        topic: run.lakehouse.read(Layer.FLATTEN, topic.name).select(
            topic.event_schema.names
        )
        for topic in topics
    }
    publish_valid_batches(run, events_by_topic)
