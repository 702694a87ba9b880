SELECT md5(claim_id) AS claim_hash_key, claim_id, claim_amount, policy_key AS policy_hash_key,
    event_timestamp AS load_date
FROM current_claims LEFT JOIN link_combinations ON entity = 'claim' AND id = claim_id
