SELECT md5(policy_id) AS policy_hash_key, policy_id, premium_amount,
    md5(c.customer_id) AS customer_hash_key, md5(a.agent_id) AS agent_hash_key,
    p.event_timestamp AS load_date
FROM current_policies p
LEFT JOIN current_customers c USING (customer_id)
LEFT JOIN current_agents a USING (agent_id)
