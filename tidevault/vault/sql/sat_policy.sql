SELECT md5(id) AS policy_hash_key, policy_type, premium_amount, start_date, end_date, status,
    event_type, event_id, event_timestamp AS load_date, hash_diff, 'KAFKA' AS record_source
FROM satellite_versions
WHERE entity = 'policy'
