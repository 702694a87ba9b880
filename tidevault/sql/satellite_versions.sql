SELECT *
FROM hashed_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity, id, event_timestamp
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
