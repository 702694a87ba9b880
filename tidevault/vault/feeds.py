"""Stage source rows for loading into the vault.

When several source rows map to the same satellite row, the latest arrival wins. A feed normalizes
arrival order into a struct that is comparable across sources, so streams, extracts and batch tables
can load the same hubs and satellites.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from tidevault.functions.times import utc_midnight
from tidevault.plans.specs import ARRIVAL_ORDER, Entity, Hub, Topic, VaultTable

ARRIVAL = "_arrival"

# Values of the vault's record_source column.
BROKER_SOURCE = "KAFKA"
EXTRACT_SOURCE = "MASTER_FILE"
TABLE_SOURCE = "BATCH_TABLE"


@dataclass(frozen=True, eq=False)
class Feed:
    """An entity's rows from a single source.

    Attributes:
        order: the columns that define arrival order. The first is the arrival timestamp.
        arrival: the same ordering as a struct, which satellites store as ``ARRIVAL``.
        source, topic: the source identifiers written to job run records.
    """

    entity: Entity
    rows: DataFrame
    order: tuple[str, ...]
    arrival: Column
    record_source: str
    source: str
    topic: str | None = None

    def ranking(self, tiebreakers: Sequence[str]) -> list[str]:
        """Return the sort columns for deduplication: arrival order, then the tiebreakers."""
        return [*self.order, *tiebreakers]

    def arrived_before(self, day: date) -> Self:
        return replace(
            self, rows=self.rows.filter(col(self.order[0]) < utc_midnight(day))
        )

    def arrived_since(self, day: date) -> Self:
        return replace(
            self, rows=self.rows.filter(col(self.order[0]) >= utc_midnight(day))
        )


def build_event_feed(
    topic: Topic, events: DataFrame, source: str | None = None
) -> Feed:
    """Build a feed of typed events, ordered by arrival at the broker.

    A flattened table may also contain imported history, whose rows have a null topic. At the same
    position, the message read from the broker takes precedence.
    """
    order, is_message = ARRIVAL_ORDER, "false"
    if "topic" in events.columns:
        events = events.withColumn("_is_message", isnotnull("topic"))
        order = (*ARRIVAL_ORDER, "_is_message")
        is_message = "_is_message"
    arrival = _arrival(
        is_event="true",
        arrived_at="kafka_timestamp",
        partition="kafka_partition",
        position="kafka_offset",
        is_message=is_message,
    )
    source = source or topic.event_table
    return Feed(topic.entity, events, order, arrival, BROKER_SOURCE, source, topic.name)


def build_event_feeds(events: Mapping[Topic, DataFrame]) -> list[Feed]:
    return [build_event_feed(topic, df) for topic, df in events.items()]


def build_extract_feed(topic: Topic, records: DataFrame, source: str) -> Feed:
    """Build a feed of extract records in landing order. An event with the same event time wins."""
    order = ("landed_at", "file_name", "line_no")
    arrival = _arrival(
        arrived_at="landed_at", file_name="file_name", position="line_no"
    )
    return Feed(
        topic.entity, records, order, arrival, EXTRACT_SOURCE, source, topic.name
    )


def build_table_feed(
    entity: Entity, df: DataFrame, source: str, read_at: datetime
) -> Feed:
    """Build a feed from an unordered batch table. Rows with a later ``read_at`` take precedence."""
    timestamped_df = df.withColumn("_read_at", lit(read_at))
    return Feed(
        entity,
        timestamped_df,
        ("_read_at",),
        _arrival(arrived_at="_read_at"),
        TABLE_SOURCE,
        source,
    )


def get_feed_for_spec(feeds: Iterable[Feed], spec: VaultTable) -> Feed:
    """Return the feed that supplies the business keys for a vault table's hub."""
    hub = spec if isinstance(spec, Hub) else spec.hub
    for feed in feeds:
        if feed.entity.hub == hub:
            return feed
    raise LookupError(f"nothing feeds {spec.table}")


def _arrival(
    *,
    is_event: str = "false",
    arrived_at: str,
    file_name: str = "''",
    partition: str = "0",
    position: str = "0L",
    is_message: str = "false",
) -> Column:
    """Build the arrival struct from SQL expressions. Field order determines sort precedence."""
    return expr(f"""struct(
            {is_event} AS is_event, {arrived_at} AS arrived_at, {file_name} AS file_name,
            {partition} AS partition, {position} AS position, {is_message} AS is_message
        ) AS {ARRIVAL}""")
