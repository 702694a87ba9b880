SELECT topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (
    SELECT *, kafka_offset - 1 - lag(kafka_offset) OVER (
        PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS gap
    FROM broker_messages
)
GROUP BY topic, kafka_partition
