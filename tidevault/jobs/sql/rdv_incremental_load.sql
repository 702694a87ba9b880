WITH first_load AS (
    SELECT * FROM hashed_events
    WHERE kafka_timestamp < '2024-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, id, event_timestamp
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
), corrected AS (
    SELECT 'sat_' || a.entity AS table_name
    FROM first_load a JOIN satellite_versions b
        ON a.entity = b.entity AND a.id = b.id
        AND a.event_timestamp IS NOT DISTINCT FROM b.event_timestamp
    WHERE a.hash_diff <> b.hash_diff
)
SELECT table_name, records_in, records_inserted, records_updated,
    records_in - records_inserted - records_updated AS records_skipped, rows_total
FROM (
    SELECT table_name,
        (SELECT count(*) FROM all_events WHERE entity = t.entity) AS records_in,
        (SELECT count(*) FROM vault_keys
            WHERE table_name = t.table_name AND first_seen >= '2024-07-01') AS records_inserted,
        (SELECT count(*) FROM corrected WHERE table_name = t.table_name) AS records_updated,
        (SELECT count(*) FROM vault_keys WHERE table_name = t.table_name) AS rows_total
    FROM vault_tables t
)
