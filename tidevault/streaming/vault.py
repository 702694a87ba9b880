"""Merge incoming messages directly into the vault without rereading the typed event history."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tidevault.audit.run import JobRun
from tidevault.concurrency import run_in_parallel
from tidevault.functions.times import now
from tidevault.ingestion.payloads import flatten
from tidevault.operators.frames import cached
from tidevault.plans.specs import Topic
from tidevault.sources.broker import MessageSource
from tidevault.sources.tables import MicroBatch
from tidevault.streaming.batches import for_each_batch
from tidevault.vault.feeds import Feed, build_event_feed
from tidevault.vault.loading import create_tables, merge_feeds

NAME = "bronze_to_rdv"


def stream_messages_into_vault(
    run: JobRun,
    topics: Iterable[Topic],
    source: MessageSource,
    *,
    every: str | None = None,
) -> None:
    """Parse each topic's raw messages and stream them into the vault."""

    def build_feed(topic: Topic) -> Feed:
        events = flatten(source.stream(topic), topic.schema)
        return build_event_feed(topic, events, source.describe(topic))

    stream_into_vault(
        run, {f"vault_{topic.name}": build_feed(topic) for topic in topics}, every=every
    )


def stream_into_vault(
    run: JobRun, feeds: Mapping[str, Feed], *, every: str | None = None
) -> None:
    """Run one streaming query per feed, merging its micro-batches into the feed's vault tables.

    Each feed is checkpointed under its name. The merges are idempotent, so replaying a batch has
    no effect.
    """

    def run_stream(name: str) -> None:
        feed = feeds[name]

        def merge_batch(batch_df: DataFrame, _: MicroBatch) -> None:
            with cached(batch_df):
                merge_feeds(
                    run,
                    [replace(feed, rows=batch_df)],
                    load_time=now(),
                    incremental=True,
                )

        required_columns = {*feed.entity.source_columns, *feed.order}
        stream = feed.rows.select(
            [column for column in feed.rows.columns if column in required_columns]
        )
        for_each_batch(run.lakehouse, name, stream, merge_batch, every=every)
        create_tables(run.lakehouse, feed)

    run_in_parallel(
        run.lakehouse.spark, run_stream, feeds, workers=len(feeds) or 1, keep_going=True
    )
