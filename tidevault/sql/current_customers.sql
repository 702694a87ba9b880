SELECT *
FROM customer_events
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY event_timestamp DESC NULLS LAST,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
