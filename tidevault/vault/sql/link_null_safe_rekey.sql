SELECT *, md5(concat_ws('||', policy_id, customer_id, agent_id)) AS old_hash_key,
    count(*) OVER (PARTITION BY old_hash_key) AS sharing_old_key,
    sha256(strlen(policy_id) || ':' || policy_id
        || coalesce(strlen(customer_id) || ':' || customer_id, '-')
        || coalesce(strlen(agent_id) || ':' || agent_id, '-')) AS new_hash_key
FROM (SELECT DISTINCT policy_id, customer_id, agent_id FROM policy_events)
WHERE policy_id IS NOT NULL
