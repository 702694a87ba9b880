"""Load the raw data vault from typed rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tidevault.audit.run import JobRun, Step
from tidevault.concurrency import DEFAULT_WORKERS
from tidevault.ingestion.extracts import (
    get_accepted_records,
    classify_lines,
    quarantine_lines,
)
from tidevault.jobs.rule_tables import check_vault_references
from tidevault.plans.specs import Topic
from tidevault.quality.rules import TableRule, build_link_rules
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.streaming.vault import stream_into_vault
from tidevault.vault.feeds import Feed, build_event_feed, build_extract_feed
from tidevault.vault.loading import load_recorded, merge_feeds

NAME = "flatten_to_rdv"
EXTRACTS_NAME = "extracts_to_rdv"


def load_topics(
    run: JobRun,
    topics: Sequence[Topic],
    *,
    incremental: bool = False,
    rules: DataFrame | None = None,
    workers: int = DEFAULT_WORKERS,
) -> None:
    """Load the vault from the topics' flatten tables, then check referential integrity.

    Args:
        incremental: read only the messages flattened since the last incremental run. This
            excludes imported history, which requires one full load.
        rules: a rules table to evaluate instead of the default link rules.
        workers: the number of tables to merge concurrently during a full load.
    """
    feeds = read_flatten_feeds(run.lakehouse, topics)
    if incremental:
        _backfill_new_tables(run, feeds)
        _load_new_rows(run, topics)
    else:
        merge_feeds(run, feeds, workers=workers)
    if rules is None:
        check_references(run, feeds)
    else:
        check_vault_references(run, rules, topics)


def read_flatten_feeds(lakehouse: Lakehouse, topics: Iterable[Topic]) -> list[Feed]:
    """Read each topic's full flatten table as a feed."""
    tables = {topic: lakehouse.table(Layer.FLATTEN, topic.name) for topic in topics}
    return [
        build_event_feed(topic, table.read(), table.name)
        for topic, table in tables.items()
    ]


def load_vault(run: JobRun, feeds: Sequence[Feed]) -> list[Step]:
    """Merge the feeds into their vault tables, then check the links' referential integrity.

    References are checked only after all tables are loaded, so a link whose target arrives in the
    same load isn't reported as an orphan.
    """
    steps = merge_feeds(run, feeds)
    check_references(run, feeds)
    return steps


def load_extracts(
    run: JobRun, lines_df: DataFrame, topics: Sequence[Topic], source: str
) -> list[Step]:
    """Load master data from extract file lines and quarantine the rejected lines."""
    quarantine_lines(run.lakehouse, classify_lines(lines_df, topics))
    feeds = [
        build_extract_feed(topic, get_accepted_records(lines_df, topic), source)
        for topic in topics
    ]
    return load_vault(run, feeds)


def check_references(run: JobRun, feeds: Iterable[Feed]) -> DataFrame:
    """Record and return each link table's orphan rate against every hub it references."""
    rules = [
        TableRule(link.table, rule, feed.topic)
        for feed in feeds
        for link in feed.entity.links
        for rule in build_link_rules(link)
    ]
    return run.check(Layer.VAULT, rules)


def _backfill_new_tables(run: JobRun, feeds: Iterable[Feed]) -> None:
    """Backfill the full history of satellites and links newly added to an existing hub."""
    for feed in feeds:
        specs = feed.entity.tables
        new_specs = [
            spec
            for spec in specs
            if not run.lakehouse.table(Layer.VAULT, spec.table).exists()
        ]
        for spec in new_specs if feed.entity.hub not in new_specs else ():
            load_recorded(run, feed, spec, run.started_at)


def _load_new_rows(run: JobRun, topics: Iterable[Topic]) -> None:
    """Stream newly flattened rows into the vault.

    Checkpoints are keyed by the table's stream folder, so a replayed table is reread in full.
    """
    feeds = {}
    for topic in topics:
        table = run.lakehouse.stream_table(Layer.FLATTEN, topic.name)
        checkpoint_name = f"vault_{topic.name}_{table.snapshot().stream_folder}"
        feeds[checkpoint_name] = build_event_feed(
            topic, table.read_stream(), table.name
        )
    stream_into_vault(run, feeds)
