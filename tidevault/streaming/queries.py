"""Streaming jobs that process all available data from the tables in a directory.

Each function creates a scratch lakehouse under the session's shared directory, runs its stream to
completion and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidevault.audit.run import JobRun
from tidevault.operators.frames import union_all
from tidevault.plans.insurer import BOOKINGS, CLAIMS, DIM_POLICY, POLICIES, TOPICS
from tidevault.plans.specs import Satellite, VaultTable
from tidevault.sources.broker import MessageArchive
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.streaming import vault
from tidevault.streaming.alerts import emit_claim_alerts
from tidevault.streaming.anomalies import detect_booking_anomalies
from tidevault.streaming.bursts import maintain_bursts
from tidevault.streaming.dedup import EVENT_KEY, deduplicate_events
from tidevault.streaming.dimensions import maintain_dimension
from tidevault.streaming.monitor import monitor_quality
from tidevault.streaming.payouts import maintain_payout_matches
from tidevault.streaming.totals import maintain_daily_totals
from tidevault.vault.history import get_latest_events
from tidevault.vault.rows import LOAD_DATE


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge messages into an empty vault in micro-batches and return the keys of all vault rows."""
    lakehouse = Lakehouse.scratch(spark)
    messages = MessageArchive.of(Dataset(spark, data_dir))
    with JobRun(lakehouse, vault.NAME) as run:
        vault.stream_messages_into_vault(run, TOPICS, messages)

    def read_keys(spec: VaultTable) -> DataFrame:
        is_satellite = isinstance(spec, Satellite)
        return lakehouse.read(Layer.VAULT, spec.table).select(
            lit(spec.table).alias("table_name"),
            col(spec.hub.hash_key if is_satellite else spec.hash_key).alias("hash_key"),
            *(
                [col(LOAD_DATE).alias("version_time"), "event_id"]
                if is_satellite
                else []
            ),
        )

    return union_all(
        read_keys(spec) for topic in TOPICS for spec in topic.entity.tables
    )


def stream_dim_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the policy dimension incrementally from the policy event stream."""
    events = Dataset(spark, data_dir).event_stream(POLICIES)
    return maintain_dimension(Lakehouse.scratch(spark), events, DIM_POLICY).read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate booking events that were resent or stored twice."""
    events = Dataset(spark, data_dir).event_stream(BOOKINGS)
    table = deduplicate_events(Lakehouse.scratch(spark), events, BOOKINGS.event_table)
    return table.read().drop(EVENT_KEY)


def stream_bookings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily booking totals, with corrections replacing earlier versions."""
    events = Dataset(spark, data_dir).event_stream(BOOKINGS)
    return maintain_daily_totals(Lakehouse.scratch(spark), events).read()


def stream_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud review alerts for newly reported claims.

    A claim triggers an alert for an unknown policy, a loss outside or early in the policy term, or
    an amount far above the premium.
    """
    dataset = Dataset(spark, data_dir)
    policies = get_latest_events(dataset.events(POLICIES), POLICIES.key)
    return emit_claim_alerts(
        Lakehouse.scratch(spark), dataset.event_stream(CLAIMS), policies
    ).read()


def stream_payout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid claim with its matching payout booking, if any.

    A match pays the same amount on the same policy within a week. Unmatched claims are marked as
    paid but have no corresponding payout on record.
    """
    claims, bookings = map(Dataset(spark, data_dir).event_stream, (CLAIMS, BOOKINGS))
    return maintain_payout_matches(Lakehouse.scratch(spark), claims, bookings).read()


def stream_claim_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more claims in quick succession on the same policy."""
    events = Dataset(spark, data_dir).event_stream(CLAIMS)
    return maintain_bursts(Lakehouse.scratch(spark), events).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message quality metrics per topic and day.

    Daily metrics expose a producer fault on the day it starts, which a table-wide rate would hide.
    """
    messages = MessageArchive.of(Dataset(spark, data_dir))
    return monitor_quality(Lakehouse.scratch(spark), messages, TOPICS).read()


def stream_booking_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bookings whose amount or timing is anomalous for their policy.

    These can indicate misplaced decimal points, duplicate charges or activity on dormant policies.
    """
    dataset = Dataset(spark, data_dir)
    policies = get_latest_events(dataset.events(POLICIES), POLICIES.key)
    return detect_booking_anomalies(
        Lakehouse.scratch(spark), dataset.event_stream(BOOKINGS), policies
    ).read()
