SELECT kafka_partition, kafka_offset, kafka_timestamp, decode(msg_key) AS msg_key, raw_json,
    id AS payment_id, policy_id, amount, currency, payment_date, status, event_id, event_timestamp,
    event_type
FROM typed_messages
WHERE topic = 'payments'
