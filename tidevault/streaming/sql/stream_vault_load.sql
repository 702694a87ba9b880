WITH loaded AS (SELECT * FROM typed_messages WHERE configured AND id IS NOT NULL)
SELECT 'sat_' || entity AS table_name, md5(id) AS hash_key, event_timestamp AS version_time,
    last(event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS event_id
FROM loaded
GROUP BY ALL
UNION
SELECT 'hub_' || entity, md5(id), NULL, NULL FROM loaded
UNION
SELECT 'link_' || entity || '_policy', md5(concat_ws('||', id, policy_id)), NULL, NULL
FROM loaded WHERE entity IN ('booking', 'claim', 'risk')
UNION
SELECT 'link_policy_customer_agent', md5(concat_ws('||', id, customer_id, agent_id)), NULL, NULL
FROM loaded WHERE entity = 'policy'
