SELECT * FROM gold_facts
UNION ALL
SELECT 'dim_customer', md5(customer_id), customer_id, NULL, NULL, NULL, NULL, event_timestamp
FROM current_customers
UNION ALL
SELECT 'dim_agent', md5(agent_id), agent_id, NULL, NULL, NULL, NULL, event_timestamp
FROM current_agents
UNION ALL
SELECT 'dim_policy', md5(policy_id), policy_id, NULL, NULL, NULL, NULL, event_timestamp
FROM current_policies
