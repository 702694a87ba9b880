"""Queries that build gold tables from a directory of exported event tables.

Functions that persist tables write to a new lakehouse under the session's shared directory, and
load only the vault tables that they need.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidevault.concurrency import run_in_parallel
from tidevault.functions.times import now
from tidevault.gold.bridges import (
    attribute_bookings,
    build_claim_bridge,
    build_point_in_time_table,
)
from tidevault.gold.building import rebuild_table
from tidevault.gold.star import Tables, fact_rows, build_grain_report, get_latest_state
from tidevault.ingestion.extracts import get_accepted_records
from tidevault.operators.frames import union_all
from tidevault.operators.snapshots import SnapshotCalendar
from tidevault.plans import insurer
from tidevault.plans.insurer import AGENTS, BOOKINGS, CLAIMS, CUSTOMERS, POLICIES
from tidevault.plans.specs import Dimension, Fact, Grain, Model, VaultTable
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.vault.feeds import (
    EXTRACT_SOURCE,
    Feed,
    build_event_feed,
    build_event_feeds,
    build_extract_feed,
    get_feed_for_spec,
)
from tidevault.vault.history import compute_validity_periods
from tidevault.vault.loading import load_tables
from tidevault.vault.rows import (
    LOAD_DATE,
    RECORD_SOURCE,
    build_combination_rows,
    hash_key,
    vault_rows,
)

MONTH_STARTS = SnapshotCalendar(date(2023, 2, 1), date(2025, 1, 1))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with the latest contact details.

    All attributes come from the latest version; nulls are not forward-filled from older versions.
    """
    return _build_and_read_dimension(spark, data_dir, insurer.DIM_CUSTOMER)


def dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per agent with the latest name, region and experience."""
    return _build_and_read_dimension(spark, data_dir, insurer.DIM_AGENT)


def dim_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per policy with its latest terms and status."""
    return _build_and_read_dimension(spark, data_dir, insurer.DIM_POLICY)


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's latest amount, with one row per claim-policy link.

    The policy key is null if the policy is unknown, or if a hash key collision assigned the link
    row to another claim.
    """
    return _build_and_read_fact(spark, data_dir, insurer.FACT_CLAIMS_PER_LINK)


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's latest amount, with one row per policy it was ever linked to."""
    return _build_and_read_fact(spark, data_dir, insurer.FACT_BOOKINGS)


def fact_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's latest premium, joined independently to its customers and agents.

    The joins fan out to n squared rows for a policy with n links, so don't sum premiums here.
    """
    return _build_and_read_fact(spark, data_dir, insurer.FACT_POLICIES)


def fact_policies_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's latest premium, with one row per observed customer-agent pair."""
    fact = insurer.FACT_POLICIES_PER_LINK
    return fact_rows(_derive_fact_sources(spark, data_dir, fact), fact)


def fact_policies_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per policy with its current customer and agent, so premiums are additive."""
    fact = insurer.FACT_POLICIES_CURRENT
    return fact_rows(_derive_fact_sources(spark, data_dir, fact), fact)


def fact_bookings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with its policy's customer and agent as of the transaction date."""
    read_events = Dataset(spark, data_dir).events
    return attribute_bookings(read_events(BOOKINGS), read_events(POLICIES))


def fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fact table is empty or has duplicate keys, and count unresolved rows."""
    facts = insurer.MODEL.facts
    return union_all(
        build_grain_report(_derive_fact_sources(spark, data_dir, fact), fact)
        for fact in facts
    )


def dim_agent_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent dimension from a vault loaded from both the event stream and the extracts."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    spec = insurer.DIM_AGENT
    extract_df = get_accepted_records(dataset.read("master_lines"), AGENTS)
    load_tables(
        lakehouse, [build_event_feed(AGENTS, dataset.events(AGENTS))], spec.sources
    )
    load_tables(
        lakehouse,
        [build_extract_feed(AGENTS, extract_df, "master_lines")],
        spec.sources,
    )
    vault_dfs = {
        source.table: lakehouse.read(Layer.VAULT, source.table)
        for source in spec.sources
    }
    return get_latest_state(vault_dfs, spec.satellite).select(
        spec.hub.hash_key,
        spec.hub.business_key,
        *spec.attributes,
        LOAD_DATE,
        (col(RECORD_SOURCE) == EXTRACT_SOURCE).alias("from_file"),
    )


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2).

    Periods have no overlaps or gaps, so a point-in-time lookup finds at most one row per customer.
    """
    spec = insurer.DIM_CUSTOMER
    events_df = Dataset(spark, data_dir).events(CUSTOMERS)
    return compute_validity_periods(events_df, CUSTOMERS.key).select(
        hash_key(events_df, CUSTOMERS.key).alias(spec.hub.hash_key),
        CUSTOMERS.key,
        "version_no",
        *spec.attributes,
        "valid_from",
        "valid_to",
        "is_current",
    )


def policy_point_in_time(
    spark: SparkSession, data_dir: str, calendar: SnapshotCalendar = MONTH_STARTS
) -> DataFrame:
    """Return the policy, customer and agent versions in effect at the start of each month.

    This point-in-time (PIT) table lets historical reports equi-join the satellites on key and
    load date.
    """
    read_events = Dataset(spark, data_dir).events
    return build_point_in_time_table(
        read_events(POLICIES), read_events(CUSTOMERS), read_events(AGENTS), calendar
    )


def claim_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per claim with its policy, customer and agent.

    Only current foreign keys are joined, so historical links never duplicate a claim.
    """
    read_events = Dataset(spark, data_dir).events
    return build_claim_bridge(
        read_events(CLAIMS),
        read_events(POLICIES),
        read_events(CUSTOMERS),
        read_events(AGENTS),
    )


def _read_feeds(
    spark: SparkSession, data_dir: str, specs: Collection[VaultTable]
) -> list[Feed]:
    topics = [topic for topic in insurer.TOPICS if topic.entity.hub in specs]
    return build_event_feeds(Dataset(spark, data_dir).events_by_topic(*topics))


def _derive_fact_sources(spark: SparkSession, data_dir: str, fact: Fact) -> Tables:
    """Build a fact's source DataFrames without persisting them.

    Hubs are used in place of dimensions, since they have the same keys.
    """
    specs = {spec.table: spec for spec in fact.sources}
    specs |= {dimension.table: dimension.hub for dimension in fact.dimensions}
    feeds = _read_feeds(spark, data_dir, specs.values())
    source_dfs = {
        name: vault_rows(get_feed_for_spec(feeds, spec), spec, now())
        for name, spec in specs.items()
    }
    for link in fact.links if fact.grain is Grain.PER_COMBINATION else ():
        source_dfs[link.table] = build_combination_rows(
            get_feed_for_spec(feeds, link), link, now()
        )
    return source_dfs


def _build_lakehouse(spark: SparkSession, data_dir: str, model: Model) -> Lakehouse:
    lakehouse = Lakehouse.scratch(spark)
    load_tables(
        lakehouse, _read_feeds(spark, data_dir, model.gold_sources), model.gold_sources
    )
    for specs in (model.dimensions, model.facts):
        run_in_parallel(spark, partial(rebuild_table, lakehouse), specs)
    return lakehouse


def _build_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return _build_lakehouse(spark, data_dir, Model(dimensions=(dimension,))).read(
        Layer.GOLD, dimension.table
    )


def _build_and_read_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    model = Model(dimensions=fact.dimensions, facts=(fact,))
    return _build_lakehouse(spark, data_dir, model).read(Layer.GOLD, fact.table)
