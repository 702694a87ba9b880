SELECT md5(claim_id) AS claim_hash_key, claim_id,
    if(min(kafka_timestamp) < '2024-07-01', '2024-07-01', '2025-01-01')::TIMESTAMPTZ AS load_date,
    'KAFKA' AS record_source
FROM claim_events
WHERE claim_id IS NOT NULL
GROUP BY claim_id
