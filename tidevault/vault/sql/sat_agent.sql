SELECT md5(id) AS agent_hash_key, name, region, experience_years,
    event_type, event_id, event_timestamp AS load_date, hash_diff, 'KAFKA' AS record_source
FROM satellite_versions
WHERE entity = 'agent'
