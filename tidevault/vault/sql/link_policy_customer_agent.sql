-- Leaves out load_date, which is the time of the load.
SELECT md5(link_text) AS policy_customer_agent_link_hash_key, md5(policy_id) AS policy_hash_key,
    md5(customer_id) AS customer_hash_key, md5(agent_id) AS agent_hash_key,
    'KAFKA' AS record_source
FROM link_combinations
WHERE entity = 'policy'
