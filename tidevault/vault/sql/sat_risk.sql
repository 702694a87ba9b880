SELECT md5(id) AS risk_hash_key, risk_score, risk_category, assessment_date,
    event_type, event_id, event_timestamp AS load_date, hash_diff, 'KAFKA' AS record_source
FROM satellite_versions
WHERE entity = 'risk'
