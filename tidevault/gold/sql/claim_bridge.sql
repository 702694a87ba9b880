SELECT claim_id, claim.policy_id, claim_amount, claim_status, policy_type, p.customer_id,
    c.name AS customer_name, p.agent_id, a.region AS agent_region,
    c.customer_id IS NOT NULL AND a.agent_id IS NOT NULL AS is_complete
FROM current_claims claim
LEFT JOIN current_policies p USING (policy_id)
LEFT JOIN current_customers c USING (customer_id)
LEFT JOIN current_agents a USING (agent_id)
