WITH messages AS (SELECT DISTINCT * FROM all_events),
payloads AS (
    SELECT DISTINCT * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset)
    FROM messages
    WHERE id IS NOT NULL
), counted AS (
    SELECT entity,
        (SELECT count(*) FROM all_events WHERE entity = e.entity) AS source_rows,
        (SELECT count(*) FROM messages WHERE entity = e.entity) AS message_rows,
        (SELECT count(id) FROM messages WHERE entity = e.entity) AS identified_rows,
        (SELECT count(*) FROM payloads WHERE entity = e.entity) AS payload_rows,
        (SELECT count(*) FROM vault_keys WHERE table_name = 'sat_' || e.entity) AS satellite_rows,
        (SELECT count(*) FROM vault_keys WHERE table_name = 'hub_' || e.entity) AS hub_rows
    FROM entities e
)
SELECT entity, source_rows, source_rows - message_rows AS stored_twice,
    message_rows - identified_rows AS rejected, identified_rows - payload_rows AS resent,
    payload_rows - satellite_rows AS overwritten, satellite_rows, hub_rows
FROM counted
