-- One row per link row. The resolved keys are null where no such id exists.
SELECT entity, link_table, link_text, id, policy_id, customer_id, agent_id,
    if(policy_id IN (SELECT policy_id FROM policy_events), md5(policy_id), NULL) AS policy_key,
    if(customer_id IN (SELECT customer_id FROM customer_events), md5(customer_id), NULL)
        AS customer_key,
    if(agent_id IN (SELECT agent_id FROM agent_events), md5(agent_id), NULL) AS agent_key
FROM all_events
WHERE id IS NOT NULL AND link_table IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY link_table, link_text ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
