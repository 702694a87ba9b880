"""Run a stream in micro-batches from its checkpoint, keeping state in Spark's state store."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    current_timestamp,
    sort_array,
    struct,
)

from tidevault.operators.frames import cached
from tidevault.session import STATE_STORE_SETTINGS
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.stream_tables import stopping
from tidevault.sources.tables import MicroBatch

# The Spark local property holding the query ID, which is stable for the life of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
# A query copies the session config at startup, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()

type Handler = Callable[[DataFrame, MicroBatch], None]


def for_each_batch(
    lakehouse: Lakehouse,
    name: str,
    stream_df: DataFrame,
    handler: Handler,
    *,
    stateful: bool = False,
    every: str | None = None,
) -> None:
    """Pass each micro-batch to ``handler``, which must be idempotent as a crash can replay a batch.

    Spark does not push filters or column pruning through ``foreachBatch``, so the stream should
    contain only the data that is needed.

    Args:
        name: identifies the checkpoint within the lakehouse.
        stateful: whether the stream keeps state, in RocksDB unless the session configures another
            state store. Each batch then holds the updated keys, and the handler must evaluate it
            exactly once; see ``with_materialized_batch``.
        every: a trigger interval such as ``"1 minute"`` to keep the stream running. By default it
            stops after processing all available data.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        if stateful:
            # State updates use the state store's fixed partition count, even for small batches.
            df = df.hint("rebalance")
        # Spark disables AQE for stateful streams, but the handler runs batch queries.
        with _override_spark_conf(session, {"spark.sql.adaptive.enabled": "true"}):
            handler(
                df,
                MicroBatch(
                    session.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY), batch_id
                ),
            )

    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .queryName(f"{lakehouse.table_name(Layer.LIVE, name)}/{uuid.uuid4().hex}")
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", lakehouse.checkpoint(Layer.LIVE, name))
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        with _override_spark_conf(
            spark, {key: STATE_STORE_SETTINGS[key] for key in unset_keys}
        ):
            started_query = writer.start()
    with stopping(started_query) as query:
        query.awaitTermination()


def with_materialized_batch(handler: Handler) -> Handler:
    """Materialize each batch once up front, for a handler that reads it repeatedly or not at all."""

    def wrapper(df: DataFrame, batch: MicroBatch) -> None:
        with cached(df):
            df.count()
            handler(df, batch)

    return wrapper


def track_distinct_values(
    stream_df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return sorted arrays of the ``earlier`` and ``new`` distinct values for each key in a batch.

    All of a key's distinct values share one state store entry. This suits keys with few values,
    such as the versions of a booking or claim, but not a key as coarse as a policy.
    """
    # In a streaming query this is the batch timestamp, which is unchanged when a batch is replayed.
    batch_timestamp = current_timestamp()
    state_df = (
        stream_df.select(*keys, value.alias("value"), batch_timestamp.alias("batch"))
        .groupBy(*keys)
        .agg(collect_set(struct("value", "batch")).alias("entries"))
        .withColumn("this_batch", batch_timestamp)
    )
    earlier_values = F.filter(
        "entries", lambda entry: entry["batch"] != col("this_batch")
    )["value"]
    return state_df.select(
        *keys,
        sort_array(array_distinct(earlier_values)).alias("earlier"),
        sort_array(array_except("entries.value", earlier_values)).alias("new"),
    )


@contextmanager
def _override_spark_conf(
    session: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: session.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        session.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                session.conf.unset(key)
            else:
                session.conf.set(key, value)
