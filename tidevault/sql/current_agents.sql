SELECT *
FROM agent_events
WHERE agent_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY agent_id
    ORDER BY event_timestamp DESC NULLS LAST,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
