SELECT md5(id) AS claim_hash_key, claim_amount, claim_date, claim_status, fraud_flag,
    event_type, event_id, event_timestamp AS load_date, hash_diff, 'KAFKA' AS record_source
FROM satellite_versions
WHERE entity = 'claim'
