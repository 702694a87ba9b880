"""Update a dimension incrementally as events arrive, instead of rebuilding it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from tidevault.plans.specs import EVENT_TIME, Dimension
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.batches import for_each_batch
from tidevault.vault.history import RECENCY_ORDER
from tidevault.vault.rows import LOAD_DATE, hash_key


def maintain_dimension(
    lakehouse: Lakehouse,
    events: DataFrame,
    dimension: Dimension,
    *,
    every: str | None = None
) -> Table:
    """Maintain a table of each business key's latest attributes and ``first_seen`` timestamp.

    Streaming state holds one max and one min per key. Both aggregates are order-independent, so
    late events are always handled and no watermark is needed.
    """
    business_key = dimension.hub.business_key
    table = lakehouse.change_log(dimension.table)
    latest = col("latest")
    updates = (
        events.filter(isnotnull(business_key))
        .groupBy(business_key)
        .agg(
            F.max(struct(*RECENCY_ORDER, *dimension.attributes)).alias("latest"),
            F.min("kafka_timestamp").alias("first_seen"),
        )
        .select(
            hash_key(events, business_key).alias(dimension.hub.hash_key),
            business_key,
            *[latest[name].alias(name) for name in dimension.attributes],
            latest[EVENT_TIME].alias(LOAD_DATE),
            "first_seen",
        )
    )

    def write_batch(df: DataFrame, _: MicroBatch) -> None:
        table.append(df)

    table.create_if_missing(updates.schema, [business_key])
    for_each_batch(
        lakehouse, dimension.table, updates, write_batch, stateful=True, every=every
    )
    return table
