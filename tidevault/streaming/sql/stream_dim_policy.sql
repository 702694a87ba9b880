SELECT md5(policy_id) AS policy_hash_key, policy_id, policy_type, premium_amount, start_date,
    end_date, status, event_timestamp AS load_date,
    (SELECT min(kafka_timestamp) FROM policy_events WHERE policy_id = p.policy_id) AS first_seen
FROM current_policies p
