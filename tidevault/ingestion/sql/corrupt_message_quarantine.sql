SELECT topic, kafka_partition, kafka_offset,
    CASE
        WHEN msg_value IS NULL THEN 'TOMBSTONE'
        WHEN doc IS NULL THEN 'MALFORMED'
        WHEN bad_fields IS NOT NULL THEN 'MISTYPED'
        WHEN id IS NULL THEN 'NO_ID'
    END AS reason,
    bad_fields, raw_json
FROM typed_messages
WHERE configured AND reason IS NOT NULL
