SELECT *,
    CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT ELSE 0 END AS cents
FROM booking_events
WHERE booking_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY booking_id
    ORDER BY event_timestamp DESC NULLS LAST,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
