-- One row per row of a vault table, with the first arrival of its key.
SELECT 'hub_' || entity AS table_name, min(kafka_timestamp) AS first_seen
FROM all_events WHERE id IS NOT NULL GROUP BY entity, id
UNION ALL
SELECT 'sat_' || entity, min(kafka_timestamp)
FROM all_events WHERE id IS NOT NULL GROUP BY entity, id, event_timestamp
UNION ALL
SELECT link_table, min(kafka_timestamp)
FROM all_events WHERE id IS NOT NULL AND link_table IS NOT NULL GROUP BY link_table, link_text
