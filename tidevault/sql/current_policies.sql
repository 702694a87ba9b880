SELECT *,
    CASE WHEN isfinite(premium_amount) THEN round(premium_amount * 100)::BIGINT ELSE 0 END AS cents
FROM policy_events
WHERE policy_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY policy_id
    ORDER BY event_timestamp DESC NULLS LAST,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
