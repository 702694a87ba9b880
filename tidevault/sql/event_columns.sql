SELECT entity || '_events' AS table_name,
    unnest(fields || ['kafka_partition', 'kafka_offset', 'kafka_timestamp']) AS column_name,
    (SELECT count(*) FROM all_events WHERE entity = t.entity) AS row_count
FROM topic_fields t
WHERE configured
