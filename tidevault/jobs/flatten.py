"""Parse each topic's raw messages into its typed flatten table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidevault.audit.run import JobRun, Step
from tidevault.concurrency import run_in_parallel
from tidevault.ingestion.drift import schema_changes
from tidevault.ingestion.payloads import flatten, flatten_schema
from tidevault.jobs.rule_tables import check_flatten_tables
from tidevault.plans.specs import Topic
from tidevault.quality.rules import TableRule
from tidevault.sources.broker import BronzeTables, MessageSource
from tidevault.sources.lakehouse import Lakehouse, Layer

NAME = "bronze_to_flatten"
HISTORY_NAME = "history_to_flatten"


def flatten_topics(
    run: JobRun,
    topics: Sequence[Topic],
    source: MessageSource | None = None,
    *,
    replay: bool = False,
    rules: DataFrame | None = None,
) -> list[Step]:
    """Flatten and append the topics' new messages in parallel, then run data quality checks.

    If a topic's schema differs from its stored table, the changes are recorded first. A failed
    topic doesn't block the others; the job fails after they have finished.

    Args:
        source: the raw message source; defaults to the lakehouse's bronze tables.
        replay: rebuild the tables from all messages, to backfill a new field or change a type.
        rules: a table of data quality rules to use instead of those defined on the topics.
    """
    lakehouse = run.lakehouse
    source = source or BronzeTables(lakehouse)
    completed_topics = []

    def flatten_topic(topic: Topic) -> Step:
        table = lakehouse.stream_table(Layer.FLATTEN, topic.name)
        with run.step(
            Layer.FLATTEN, table.name, source.describe(topic), topic=topic.name
        ) as step:
            declared_schema = flatten_schema(topic.schema)
            stored_schema = table.snapshot_or_empty(declared_schema).schema
            if stored_schema != declared_schema:
                changes_df = schema_changes(
                    lakehouse.spark, topic.name, stored_schema, declared_schema
                )
                run.record_schema_changes(changes_df)
            write = table.replay if replay else table.drain
            step.records_in = write(flatten(source.stream(topic), topic.schema))
            step.records_inserted = step.records_in
        completed_topics.append(topic)
        return step

    try:
        return run_in_parallel(lakehouse.spark, flatten_topic, topics, keep_going=True)
    finally:
        if rules is None:
            topic_rules = [
                TableRule(topic.name, rule, topic.name)
                for topic in completed_topics
                for rule in topic.rules
            ]
            run.check(Layer.FLATTEN, topic_rules)
        else:
            check_flatten_tables(run, rules, completed_topics)


def import_history(run: JobRun, history_paths: Mapping[Topic, str]) -> list[Step]:
    """Bootstrap flatten tables with typed historical events that the broker no longer retains.

    ``history_paths`` maps each topic to its Parquet files, which are read in place. Tables that
    already have history are skipped, so the import is idempotent.
    """

    def import_topic(topic: Topic) -> Step:
        target = run.lakehouse.table_name(Layer.FLATTEN, topic.name)
        with run.step(
            Layer.FLATTEN, target, topic.event_table, topic=topic.name
        ) as step:
            step.records_inserted = import_topic_history(
                run.lakehouse, topic, history_paths[topic]
            )
        return step

    return run_in_parallel(run.lakehouse.spark, import_topic, history_paths)


def import_topic_history(lakehouse: Lakehouse, topic: Topic, path: str) -> int:
    """Import a topic's history unless already imported, and return the number of rows added."""
    table = lakehouse.stream_table(Layer.FLATTEN, topic.name)
    has_history = table.create_if_missing(flatten_schema(topic.schema)).folders
    return 0 if has_history else table.adopt(path)
