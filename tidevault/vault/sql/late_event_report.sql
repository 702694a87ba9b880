WITH arrivals AS (
    SELECT *, epoch_us(max(event_timestamp) OVER earlier) - epoch_us(event_timestamp) AS behind
    FROM (SELECT DISTINCT * FROM all_events WHERE id IS NOT NULL AND event_timestamp IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY entity, id ORDER BY kafka_timestamp, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT entity, date_trunc('month', kafka_timestamp)::DATE AS arrival_month,
    count(*) AS event_count, count(*) FILTER (behind > 0) AS overtaken,
    max(behind // 1000000) FILTER (behind > 0) AS max_behind_secs,
    count(*) FILTER (kafka_timestamp > event_timestamp + INTERVAL 24 HOURS) AS delayed
FROM arrivals
GROUP BY ALL
