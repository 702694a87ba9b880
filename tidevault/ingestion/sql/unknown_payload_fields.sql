WITH carried AS (
    SELECT topic, fields, kafka_timestamp, count(*) OVER (PARTITION BY topic) AS objects,
        unnest(list_distinct(json_keys(doc))) AS field_name
    FROM json_messages
    WHERE configured AND doc IS NOT NULL
)
SELECT topic, field_name, count(*) AS messages, min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen, count(*) / any_value(objects) AS message_share
FROM carried
WHERE NOT list_contains(fields, field_name)
GROUP BY ALL
