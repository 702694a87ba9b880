"""Ingest each topic's new messages, unmodified, into its bronze table."""

from collections.abc import Iterable

from tidevault.audit.run import JobRun, Step
from tidevault.concurrency import run_in_parallel
from tidevault.plans.specs import Topic
from tidevault.sources.broker import MessageSource
from tidevault.sources.lakehouse import Layer

NAME = "kafka_to_bronze"


def land_topics(
    run: JobRun, topics: Iterable[Topic], source: MessageSource
) -> list[Step]:
    """Ingest all available messages from the topics in parallel, each from its checkpoint.

    A failed topic doesn't block the others; the job fails after they have finished.
    """

    def ingest_topic(topic: Topic) -> Step:
        table = run.lakehouse.stream_table(Layer.BRONZE, topic.name)
        with run.step(
            Layer.BRONZE, table.name, source.describe(topic), topic=topic.name
        ) as step:
            step.records_in = step.records_inserted = table.drain(source.stream(topic))
        return step

    return run_in_parallel(run.lakehouse.spark, ingest_topic, topics, keep_going=True)
