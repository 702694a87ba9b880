"""Deduplicate events that were resent or ingested twice before they reach the vault."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, min_by, struct

from tidevault.plans.specs import ARRIVAL_ORDER, POSITION
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.batches import for_each_batch

EVENT_KEY = "event_key"


def deduplicate_events(
    lakehouse: Lakehouse,
    events: DataFrame,
    table_name: str,
    *,
    every: str | None = None
) -> Table:
    """Keep the earliest arrival per ``EVENT_KEY``: the event ID or, if null, the message position.

    Streaming state holds the earliest arrival per key. Unlike with ``dropDuplicates``, an earlier
    arrival takes precedence even if it is read later. State never expires, so duplicates are
    removed however late they arrive.
    """
    table = lakehouse.change_log(table_name)
    id_key = concat(lit("id:"), "event_id")
    position_key = concat_ws(":", *POSITION)
    deduplicated = (
        events.groupBy(coalesce(id_key, position_key).alias(EVENT_KEY))
        .agg(min_by(struct(*events.columns), struct(*ARRIVAL_ORDER)).alias("first"))
        .select("first.*", EVENT_KEY)
    )

    def write_batch(df: DataFrame, _: MicroBatch) -> None:
        table.append(df)

    table.create_if_missing(deduplicated.schema, [EVENT_KEY])
    for_each_batch(
        lakehouse, table_name, deduplicated, write_batch, stateful=True, every=every
    )
    return table
