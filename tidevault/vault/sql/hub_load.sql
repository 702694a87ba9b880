-- Leaves out load_date, which is the time of the load.
SELECT DISTINCT 'hub_' || entity AS table_name, id AS business_key, md5(id) AS hash_key,
    'KAFKA' AS record_source
FROM all_events
WHERE id IS NOT NULL
