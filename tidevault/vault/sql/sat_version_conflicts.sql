WITH messages AS (
    SELECT DISTINCT * FROM all_events WHERE id IS NOT NULL AND event_timestamp IS NOT NULL
), contested AS (
    SELECT entity, id, event_timestamp, count(*) AS payloads
    FROM (SELECT DISTINCT * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset) FROM messages)
    GROUP BY ALL
    HAVING payloads > 1
)
SELECT entity, id AS business_key, event_timestamp, count(*) AS messages, payloads,
    first(event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS first_event_id,
    last(event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS winning_event_id,
    max(kafka_timestamp) AS settled_at
FROM messages JOIN contested USING (entity, id, event_timestamp)
GROUP BY ALL
