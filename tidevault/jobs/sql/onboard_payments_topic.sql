SELECT md5(id) AS payment_hash_key, id AS payment_id, amount, currency, payment_date, status,
    event_timestamp AS load_date,
    count(DISTINCT [policy_id]) OVER (PARTITION BY id) AS link_count
FROM typed_messages
WHERE topic = 'payments' AND id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, event_timestamp
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
