SELECT *,
    CASE WHEN isfinite(claim_amount) THEN round(claim_amount * 100)::BIGINT ELSE 0 END AS cents
FROM claim_events
WHERE claim_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id
    ORDER BY event_timestamp DESC NULLS LAST,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
