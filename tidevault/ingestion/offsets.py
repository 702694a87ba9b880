"""Checks on ingested messages that use only the Kafka envelope."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    struct,
)

from tidevault.ingestion.payloads import decode_utf8
from tidevault.plans.specs import ARRIVAL_ORDER

OFFSETS_PER_BLOCK = 1 << 16

_PARTITION_KEYS = ("topic", "kafka_partition")


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report each Kafka partition's offset gaps and its share of the topic's messages.

    Gaps are detected within blocks of consecutive offsets and then across block boundaries, so no
    single task has to sort an entire large partition.
    """
    offset = col("kafka_offset")
    block_window = Window.partitionBy(*_PARTITION_KEYS, "block").orderBy(offset)
    block_stats_df = (
        messages.select(
            *_PARTITION_KEYS, offset, (offset - pmod(offset, block_size)).alias("block")
        )
        .withColumn("gap", _gap_size(lag(offset).over(block_window), offset))
        .groupBy(*_PARTITION_KEYS, "block")
        .agg(
            count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count_if(col("gap") > 0).alias("gap_count"),
            F.sum("gap").alias("missing_offsets"),
            F.max("gap").alias("largest_gap"),
        )
    )
    previous_block_end = lag("last_offset").over(
        Window.partitionBy(*_PARTITION_KEYS).orderBy("block")
    )
    gap = col("gap")
    partition_stats_df = (
        block_stats_df.withColumn(
            "gap", _gap_size(previous_block_end, col("first_offset"))
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + count_if(gap > 0)).alias("gap_count"),
            F.sum(col("missing_offsets") + gap).alias("missing_offsets"),
            F.max(greatest("largest_gap", gap)).alias("largest_gap"),
        )
    )
    topic_message_count = F.sum("messages").over(Window.partitionBy("topic"))
    return partition_stats_df.withColumn(
        "topic_share", col("messages") / topic_message_count
    )


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest message per key, as in log compaction. A tombstone marks a key deleted."""
    is_tombstone = isnull("msg_value")
    return (
        messages.filter(isnotnull("msg_key"))
        .groupBy("topic", "msg_key")
        .agg(
            F.max(struct(*ARRIVAL_ORDER, is_tombstone.alias("is_deleted"))).alias(
                "last"
            ),
            count("*").alias("messages"),
            count_if(is_tombstone).alias("tombstones"),
        )
        .select(
            "topic",
            decode_utf8("msg_key").alias("msg_key"),
            "last.kafka_partition",
            "last.kafka_offset",
            "last.kafka_timestamp",
            "last.is_deleted",
            "messages",
            "tombstones",
        )
    )


def _gap_size(previous_offset: Column, current_offset: Column) -> Column:
    return greatest(current_offset - previous_offset - 1, lit(0))
