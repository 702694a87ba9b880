"""Queries that build Data Vault tables and their history from a directory of exported event tables.

Functions that persist tables write them to a new lakehouse under the session's shared directory.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidevault.audit.run import JobRun
from tidevault.functions.times import now, utc_midnight
from tidevault.operators.frames import union_all
from tidevault.plans.insurer import (
    AGENTS,
    BOOKINGS,
    CLAIMS,
    CUSTOMERS,
    DIM_POLICY,
    HUB_CLAIM,
    LINK_BOOKING,
    LINK_CLAIM,
    LINK_POLICY,
    LINK_RISK,
    POLICIES,
    RISKS,
    SAT_BOOKING,
    TOPICS,
)
from tidevault.plans.specs import Topic, VaultTable
from tidevault.sources.broker import MessageArchive
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.vault import diagnostics
from tidevault.vault.feeds import build_event_feed, build_event_feeds
from tidevault.vault.history import compute_change_periods, detect_status_changes
from tidevault.vault.loading import load_recorded, load_tables
from tidevault.vault.rows import METADATA_COLUMNS, LOAD_DATE, RECORD_SOURCE


def hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each entity's distinct business keys into its hub and return the union of all hubs.

    IDs that appear only as foreign keys are not loaded, so orphaned references can be detected.
    """
    hubs = [topic.entity.hub for topic in TOPICS]
    lakehouse = _load_vault(spark, data_dir, TOPICS, hubs)
    return union_all(
        lakehouse.read(Layer.VAULT, hub.table).select(
            lit(hub.table).alias("table_name"),
            col(hub.business_key).alias("business_key"),
            col(hub.hash_key).alias("hash_key"),
            LOAD_DATE,
            RECORD_SOURCE,
        )
        for hub in hubs
    )


def sat_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each agent's name, region and experience."""
    return _load_satellite(spark, data_dir, AGENTS)


def sat_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each customer's contact details."""
    return _load_satellite(spark, data_dir, CUSTOMERS)


def sat_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each policy's terms."""
    return _load_satellite(spark, data_dir, POLICIES)


def sat_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each claim's amount, status and fraud flag."""
    return _load_satellite(spark, data_dir, CLAIMS)


def sat_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each booking line."""
    return _load_satellite(spark, data_dir, BOOKINGS)


def sat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each risk assessment."""
    return _load_satellite(spark, data_dir, RISKS)


def link_policy_customer_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed combination of policy, customer and agent.

    Links are insert-only, so use ``link_effectivity`` to find the current combination.
    """
    return _load_vault(spark, data_dir, [POLICIES], [LINK_POLICY]).read(
        Layer.VAULT, LINK_POLICY.table
    )


def links_to_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all past and current links from bookings, claims and risk assessments to policies."""
    links = [LINK_BOOKING, LINK_CLAIM, LINK_RISK]
    lakehouse = _load_vault(spark, data_dir, [BOOKINGS, CLAIMS, RISKS], links)
    return union_all(
        lakehouse.read(Layer.VAULT, link.table)
        .withColumnsRenamed(
            {link.hash_key: "link_hash_key", link.hub.hash_key: "hash_key"}
        )
        .select(lit(link.table).alias("table_name"), "*")
        for link in links
    )


def hub_merge_insert_only(
    spark: SparkSession,
    data_dir: str,
    first_load: date = date(2024, 7, 1),
    second_load: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill the claim hub in two loads, then retry the second load a day later.

    Each key keeps the date of the load that first inserted it.
    """
    feed = build_event_feed(CLAIMS, Dataset(spark, data_dir).events(CLAIMS))
    batches_by_date = {
        first_load: feed.arrived_before(first_load),
        second_load: feed.arrived_since(first_load),
        second_load + timedelta(days=1): feed.arrived_since(first_load),
    }
    with JobRun(Lakehouse.scratch(spark), "hub_backfill", run_type="BACKFILL") as run:
        for load_date, batch in batches_by_date.items():
            load_recorded(run, batch, HUB_CLAIM, utc_midnight(load_date))
    return run.lakehouse.read(Layer.VAULT, HUB_CLAIM.table)


def sat_merge_upsert(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Upsert bookings that arrived on or after ``since`` into a satellite of earlier arrivals.

    Returns the satellite rows labeled with their merge action: INSERTED, UPDATED or KEPT.
    """
    lakehouse = Lakehouse.scratch(spark)
    feed = build_event_feed(BOOKINGS, Dataset(spark, data_dir).events(BOOKINGS))
    with JobRun(lakehouse, "satellite_backfill", run_type="BACKFILL") as run:
        load_recorded(run, feed.arrived_before(since), SAT_BOOKING, now())
        before_df = lakehouse.read(Layer.VAULT, SAT_BOOKING.table)
        load_recorded(run, feed.arrived_since(since), SAT_BOOKING, now())
    after_df = lakehouse.read(Layer.VAULT, SAT_BOOKING.table)
    return diagnostics.classify_merge_actions(before_df, after_df, SAT_BOOKING)


def sat_policy_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy versions that change a business attribute, with the changed fields.

    The satellite's hash diff includes the event ID, so it treats every event as a change.
    """
    attributes = DIM_POLICY.attributes
    return compute_change_periods(
        Dataset(spark, data_dir).events(POLICIES), POLICIES.key, attributes
    ).select(
        POLICIES.key,
        col("effective_from").alias(LOAD_DATE),
        *attributes,
        "changed_fields",
        "versions_covered",
    )


def sat_record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each entity first appeared on the broker, was deleted upstream, or reappeared."""
    return detect_status_changes(MessageArchive.of(Dataset(spark, data_dir)).read())


def link_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods of each policy's customer and agent, which the link omits."""
    key, *reference_columns = LINK_POLICY.columns
    return compute_change_periods(
        Dataset(spark, data_dir).events(POLICIES), key, reference_columns
    ).select(
        key,
        "period_no",
        *reference_columns,
        "effective_from",
        "effective_to",
        "is_current",
    )


def link_null_safe_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the policy link's existing hash keys to collision-free replacements.

    The mapping supports a migration to ``null_safe`` keys and shows which relationships collided.
    """
    return diagnostics.rekey_link(
        Dataset(spark, data_dir).events(POLICIES), LINK_POLICY
    )


def sat_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satellite versions that have events with conflicting payloads.

    The latest arrival overwrites the others, so their payloads are not retained in the vault.
    """
    return diagnostics.find_version_conflicts(
        Dataset(spark, data_dir).events_by_topic(*TOPICS)
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often events arrive after a newer version of the same entity.

    Late events are added to history without changing gold, so historical reports can still change.
    """
    return diagnostics.summarize_late_events(
        Dataset(spark, data_dir).events_by_topic(*TOPICS)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed rows by outcome: duplicate, rejected, resent, overwritten or retained.

    The counts sum to the source row count and explain why a satellite is smaller than its topic.
    """
    return diagnostics.reconcile_row_counts(
        Dataset(spark, data_dir).events_by_topic(*TOPICS)
    )


def _load_vault(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[Topic],
    tables: Sequence[VaultTable],
) -> Lakehouse:
    lakehouse = Lakehouse.scratch(spark)
    load_tables(
        lakehouse,
        build_event_feeds(Dataset(spark, data_dir).events_by_topic(*topics)),
        tables,
    )
    return lakehouse


def _load_satellite(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    [satellite] = topic.entity.satellites
    lakehouse = _load_vault(spark, data_dir, [topic], [satellite])
    return lakehouse.read(Layer.VAULT, satellite.table).drop(*METADATA_COLUMNS)
