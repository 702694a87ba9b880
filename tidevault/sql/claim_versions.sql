SELECT *
FROM claim_events
WHERE claim_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id, event_timestamp
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
