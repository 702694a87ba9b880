SELECT hash_key AS policy_hash_key, business_key AS policy_id, measure AS premium_amount,
    customer_hash_key, agent_hash_key, load_date
FROM gold_facts
WHERE table_name = 'fact_policies'
