SELECT md5(risk_id) AS risk_hash_key, risk_id, risk_score, risk_category, assessment_date,
    policy_key AS policy_hash_key, event_timestamp AS load_date
FROM current_risks JOIN policy_pairs ON entity = 'risk' AND id = risk_id
