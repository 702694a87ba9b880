SELECT topic, decode(m.msg_key) AS msg_key, kafka_partition, kafka_offset, kafka_timestamp,
    msg_value IS NULL AS is_deleted, count(*) OVER same_key AS messages,
    count(*) FILTER (msg_value IS NULL) OVER same_key AS tombstones
FROM broker_messages m
WHERE m.msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, m.msg_key)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
