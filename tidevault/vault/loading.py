"""Merge feeds into stored vault tables. Loads are idempotent."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat_ws, count, count_if, isnotnull

from tidevault.audit.run import JobRun, Step
from tidevault.concurrency import DEFAULT_WORKERS, run_in_parallel
from tidevault.functions.times import now
from tidevault.operators.frames import materialize_with_count
from tidevault.operators.joins import filter_by_keys
from tidevault.operators.merge import (
    MergeCounts,
    insert_new,
    find_merge_candidates,
    upsert,
)
from tidevault.plans.specs import Hub, Link, Satellite, VaultTable
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.vault.feeds import ARRIVAL, Feed, get_feed_for_spec
from tidevault.vault.rows import (
    HASH_DIFF,
    compute_hash_diff,
    build_combination_rows,
    build_merge_key,
    build_rejected_record,
    vault_rows,
    version_month,
)

# Collision table column holding the link hash key that a key combination maps to and may share.
SHARED_LINK_KEY = "shared_link_key"


class FeedCounts(NamedTuple):
    """A feed's row counts: total, missing a business key, and with a ``|`` in a link column."""

    rows: int
    rejected: int
    barred: int


def merge_feeds(
    run: JobRun,
    feeds: Sequence[Feed],
    *,
    load_time: datetime | None = None,
    workers: int = DEFAULT_WORKERS,
    incremental: bool = False,
) -> list[Step]:
    """Merge each feed into its hub, satellites and links, and quarantine rows without a key.

    Each table is merged atomically, and no new merge starts after a failure. Rerunning the load
    completes the remaining tables.

    Args:
        feeds: at most one per entity, since a table does not support concurrent merges.
        load_time: the ``load_date`` of new hub and link rows; defaults to the start of the run.
        workers: the number of tables to merge in parallel.
        incremental: see ``load_table``.
    """
    spark, load_time = run.lakehouse.spark, load_time or run.started_at
    validated_feeds = list(
        zip(feeds, run_in_parallel(spark, _validate_feed, feeds), strict=True)
    )
    merge_tasks = [
        partial(
            load_recorded,
            run,
            feed,
            spec,
            load_time,
            counts=counts,
            incremental=incremental,
        )
        for feed, (counts, _) in validated_feeds
        for spec in feed.entity.tables
    ]
    quarantine_tasks = [
        partial(_quarantine_rows, run.lakehouse, feed, rejected)
        for feed, (counts, rejected) in validated_feeds
        if counts.rejected
    ]
    return run_in_parallel(
        spark, operator.call, merge_tasks + quarantine_tasks, workers=workers
    )[: len(merge_tasks)]


def load_table(
    lakehouse: Lakehouse,
    feed: Feed,
    spec: VaultTable,
    load_time: datetime,
    *,
    incremental: bool = False,
    may_collide: bool = True,
    row_count: int | None = None,
) -> MergeCounts:
    """Merge the feed into one vault table.

    Hubs and links are insert-only, so each key keeps its first-seen time. A satellite row is
    overwritten by a later arrival with a different hash diff. Satellites are partitioned by month,
    and only the affected partitions are rewritten.

    Use ``incremental`` for feeds that contain only new rows, such as streaming micro-batches. These
    are small and may arrive out of order. A later arrival then replaces a satellite row even if its
    content is unchanged; otherwise a row ordered between the two could overwrite it afterwards.
    Other feeds mostly repeat a populated table's rows, so they are first filtered to new or changed
    keys.

    Set ``may_collide`` to False to skip a scan when no link column contains the ``|`` delimiter.
    Pass the feed's ``row_count``, if known, to avoid a count when loading a new satellite.
    """
    table = lakehouse.table(Layer.VAULT, spec.table)
    merge_key = build_merge_key(feed, spec)
    is_initial_load = not (table.exists() and table.snapshot().folders)
    if isinstance(spec, Link) and spec.collisions:
        _record_key_collisions(lakehouse, feed, spec, load_time, may_collide)
    # A hub merge only shuffles business keys, so it gains nothing from prefiltering.
    should_prefilter = not (is_initial_load or incremental or isinstance(spec, Hub))
    if should_prefilter:
        compare_columns = (
            {HASH_DIFF: compute_hash_diff(feed, spec)}
            if isinstance(spec, Satellite)
            else {}
        )
        feed = replace(
            feed,
            rows=find_merge_candidates(
                feed.rows, table.read(), merge_key, compare_columns
            ),
        )
    source_df = vault_rows(
        feed,
        spec,
        load_time,
        initial=is_initial_load,
        may_collide=may_collide,
        row_count=row_count,
    )
    source_keys = (
        feed.rows.withColumns(merge_key).select(*merge_key)
        if incremental or should_prefilter
        else None
    )
    if not isinstance(spec, Satellite):
        return insert_new(table, source_df, list(merge_key), sift_by=source_keys)
    return upsert(
        table,
        source_df,
        list(merge_key),
        partition=version_month(source_df),
        replace_if=_supersedes if incremental else _is_correction,
        count_if=_hash_differs,
        sift_by=source_keys,
        gather=not is_initial_load,
    )


def load_recorded(
    run: JobRun,
    feed: Feed,
    spec: VaultTable,
    load_time: datetime,
    *,
    counts: FeedCounts | None = None,
    incremental: bool = False,
) -> Step:
    """Run ``load_table`` as an audited step of a job run."""
    target = run.lakehouse.table_name(Layer.VAULT, spec.table)
    with run.step(
        Layer.VAULT, target, feed.source, topic=feed.topic, entity=spec.table
    ) as step:
        step.records_inserted, step.records_updated = load_table(
            run.lakehouse,
            feed,
            spec,
            load_time,
            incremental=incremental,
            may_collide=counts is None or counts.barred > 0,
            row_count=None if counts is None else counts.rows,
        )
        if counts is not None:
            step.records_in, step.records_rejected = counts.rows, counts.rejected
    return step


def load_tables(
    lakehouse: Lakehouse,
    feeds: Sequence[Feed],
    specs: Iterable[VaultTable],
    *,
    incremental: bool = False,
) -> None:
    """Load only the given tables in parallel, each from its hub's feed."""
    load_time = now()

    def load(spec: VaultTable) -> None:
        load_table(
            lakehouse,
            get_feed_for_spec(feeds, spec),
            spec,
            load_time,
            incremental=incremental,
        )

    run_in_parallel(lakehouse.spark, load, specs)


def create_tables(lakehouse: Lakehouse, feed: Feed) -> None:
    """Create any missing vault tables for the feed without reading its rows."""
    for spec in feed.entity.tables:
        table = lakehouse.table(Layer.VAULT, spec.table)
        if not table.exists():
            table.create_if_missing(vault_rows(feed, spec, now()).schema)


def _validate_feed(feed: Feed) -> tuple[FeedCounts, DataFrame]:
    """Return the feed's counts and its rows without a business key, using a single scan."""
    observation = Observation()
    has_delimiter = _contains_delimiter(
        link for link in feed.entity.links if link.collisions
    )
    observed_df = feed.rows.select(
        build_rejected_record(feed).alias("row"), has_delimiter.alias("has_bar")
    ).observe(
        observation, count("*").alias("rows"), count_if("has_bar").alias("barred")
    )
    rejected, rejected_count = materialize_with_count(
        observed_df.filter(isnotnull("row")).select("row.*")
    )
    return (
        FeedCounts(observation.get["rows"], rejected_count, observation.get["barred"]),
        rejected,
    )


def _quarantine_rows(lakehouse: Lakehouse, feed: Feed, rejected: DataFrame) -> None:
    quarantine = lakehouse.table(
        Layer.QUARANTINE, f"{feed.entity.hub.name}_without_key"
    )
    insert_new(quarantine, rejected.distinct(), [ARRIVAL, "payload"])


def _contains_delimiter(links: Iterable[Link]) -> Column:
    return concat_ws("", *[name for link in links for name in link.columns]).contains(
        "|"
    )


def _record_key_collisions(
    lakehouse: Lakehouse, feed: Feed, link: Link, load_time: datetime, may_collide: bool
) -> None:
    """Record all key combinations for any link hash key ever derived from an id containing ``|``."""
    table = lakehouse.table(Layer.QUARANTINE, link.collisions)
    keyed_df = feed.rows.withColumn(
        SHARED_LINK_KEY, build_merge_key(feed, link)[link.hash_key]
    )
    ambiguous_keys = keyed_df.filter(_contains_delimiter([link])).select(
        SHARED_LINK_KEY
    )
    if table.exists():
        ambiguous_keys = ambiguous_keys.union(table.read().select(SHARED_LINK_KEY))
    elif not (may_collide and ambiguous_keys.count()):
        return
    affected_feed = replace(feed, rows=filter_by_keys(keyed_df, ambiguous_keys))
    insert_new(
        table,
        build_combination_rows(affected_feed, link, load_time, SHARED_LINK_KEY),
        [link.hash_key],
    )


def _hash_differs(stored: Column, incoming: Column) -> Column:
    return stored[HASH_DIFF] != incoming[HASH_DIFF]


def _is_correction(stored: Column, incoming: Column) -> Column:
    # The same message can parse differently after its topic is replayed with a new schema.
    return _hash_differs(stored, incoming) & (incoming[ARRIVAL] >= stored[ARRIVAL])


def _supersedes(stored: Column, incoming: Column) -> Column:
    return (incoming[ARRIVAL] > stored[ARRIVAL]) | _is_correction(stored, incoming)
