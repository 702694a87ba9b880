SELECT *
FROM risk_events
WHERE risk_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY risk_id
    ORDER BY event_timestamp DESC NULLS LAST,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
