"""Incrementally update the insurer's live tables from bronze messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidevault.audit.run import JobRun, Step
from tidevault.concurrency import run_in_parallel
from tidevault.ingestion.payloads import flatten
from tidevault.plans.insurer import BOOKINGS, CLAIMS, DIM_POLICY, POLICIES, TOPICS
from tidevault.plans.specs import Topic
from tidevault.sources.broker import BronzeTables
from tidevault.sources.lakehouse import Layer
from tidevault.sources.tables import Table
from tidevault.streaming.alerts import emit_claim_alerts
from tidevault.streaming.anomalies import detect_booking_anomalies
from tidevault.streaming.bursts import maintain_bursts
from tidevault.streaming.dedup import deduplicate_events
from tidevault.streaming.dimensions import maintain_dimension
from tidevault.streaming.monitor import monitor_quality
from tidevault.streaming.payouts import maintain_payout_matches
from tidevault.streaming.totals import maintain_daily_totals

NAME = "bronze_to_live"

# A stream's source topics, and the callable that runs it and returns its target table.
type _Stream = tuple[tuple[Topic, ...], Callable[[], Table]]


def update_live_tables(run: JobRun) -> list[Step]:
    """Run one stream per live table in parallel, each from its checkpoint until caught up.

    Alerts and anomalies are evaluated against the gold policy dimension, which must already exist.
    A failed stream doesn't block the others; the job fails after they have finished.
    """
    lakehouse = run.lakehouse
    bronze_tables = BronzeTables(run.lakehouse)

    def stream_events(topic: Topic) -> DataFrame:
        return flatten(bronze_tables.stream(topic), topic.schema).select(
            topic.event_schema.names
        )

    def read_policy_dimension() -> DataFrame:
        return lakehouse.read(Layer.GOLD, DIM_POLICY.table)

    bookings, claims, policies = map(stream_events, (BOOKINGS, CLAIMS, POLICIES))
    streams: list[_Stream] = [
        (TOPICS, lambda: monitor_quality(lakehouse, bronze_tables, TOPICS)),
        ((POLICIES,), lambda: maintain_dimension(lakehouse, policies, DIM_POLICY)),
        (
            (BOOKINGS,),
            lambda: deduplicate_events(lakehouse, bookings, BOOKINGS.event_table),
        ),
        ((BOOKINGS,), lambda: maintain_daily_totals(lakehouse, bookings)),
        (
            (BOOKINGS,),
            lambda: detect_booking_anomalies(
                lakehouse, bookings, read_policy_dimension()
            ),
        ),
        (
            (CLAIMS,),
            lambda: emit_claim_alerts(lakehouse, claims, read_policy_dimension()),
        ),
        ((CLAIMS,), lambda: maintain_bursts(lakehouse, claims)),
        (
            (CLAIMS, BOOKINGS),
            lambda: maintain_payout_matches(lakehouse, claims, bookings),
        ),
    ]

    def update_table(stream: _Stream) -> Step:
        topics, run_stream = stream
        with run.step(
            Layer.LIVE, None, ",".join(map(bronze_tables.describe, topics))
        ) as step:
            step.target_table = run_stream().name
        return step

    return run_in_parallel(lakehouse.spark, update_table, streams, keep_going=True)
