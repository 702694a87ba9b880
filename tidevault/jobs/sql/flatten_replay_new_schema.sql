SELECT kafka_partition, kafka_offset, booking_id, policy_id, amount, currency, transaction_date,
    event_id, event_timestamp, event_type, json_extract_string(doc, '/channel') AS channel
FROM typed_messages
WHERE topic = 'booking_line'
