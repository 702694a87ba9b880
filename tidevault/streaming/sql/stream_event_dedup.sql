SELECT DISTINCT *
FROM booking_events
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
