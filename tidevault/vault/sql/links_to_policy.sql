-- Leaves out load_date, which is the time of the load.
SELECT link_table AS table_name, md5(link_text) AS link_hash_key, md5(id) AS hash_key,
    md5(policy_id) AS policy_hash_key, 'KAFKA' AS record_source
FROM link_combinations
WHERE entity <> 'policy'
