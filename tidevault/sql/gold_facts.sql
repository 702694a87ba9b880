SELECT 'fact_claims' AS table_name, md5(id) AS hash_key, id AS business_key,
    claim_amount AS measure, policy_key AS policy_hash_key, NULL AS customer_hash_key,
    NULL AS agent_hash_key, event_timestamp AS load_date
FROM current_claims JOIN policy_pairs ON entity = 'claim' AND id = claim_id
UNION ALL
SELECT 'fact_bookings', md5(id), id, amount, policy_key, NULL, NULL, event_timestamp
FROM current_bookings JOIN policy_pairs ON entity = 'booking' AND id = booking_id
UNION ALL
SELECT 'fact_policies', md5(p.policy_id), p.policy_id, premium_amount, NULL, c.customer_key,
    a.agent_key, event_timestamp
FROM current_policies p
LEFT JOIN link_combinations c ON c.entity = 'policy' AND c.id = p.policy_id
LEFT JOIN link_combinations a ON a.entity = 'policy' AND a.id = p.policy_id
