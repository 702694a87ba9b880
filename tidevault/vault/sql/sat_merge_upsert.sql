WITH batches AS (
    SELECT *, if(kafka_timestamp < '2024-07-01', 1, 2) AS batch
    FROM hashed_events
    WHERE entity = 'booking'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch, id, event_timestamp
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
)
SELECT md5(id) AS booking_hash_key, event_timestamp AS load_date, transaction_type, amount,
    currency, transaction_date, event_type, event_id,
    CASE
        WHEN min(batch) OVER same_row = 2 THEN 'INSERTED'
        WHEN count(DISTINCT hash_diff) OVER same_row = 2 THEN 'UPDATED'
        ELSE 'KEPT'
    END AS merge_action
FROM batches
WINDOW same_row AS (PARTITION BY id, event_timestamp)
QUALIFY batch = if(merge_action = 'KEPT', 1, 2)
