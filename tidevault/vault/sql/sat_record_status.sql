WITH changes AS (
    SELECT *, msg_value IS NULL AS is_deleted
    FROM broker_messages
    WHERE msg_key IS NOT NULL
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER (
        PARTITION BY topic, msg_key ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
)
SELECT topic, md5(msg_key) AS hash_key, kafka_partition, kafka_offset,
    kafka_timestamp AS changed_at,
    lead(kafka_timestamp) OVER (
        PARTITION BY topic, msg_key ORDER BY kafka_timestamp, kafka_partition, kafka_offset
    ) AS superseded_at,
    is_deleted
FROM changes
