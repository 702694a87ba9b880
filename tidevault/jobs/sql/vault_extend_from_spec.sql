SELECT 'sat_policy_cover' AS table_name, md5(policy_id) AS policy_hash_key,
    event_timestamp AS version_time, start_date, end_date, status,
    md5(concat_ws('||', start_date, end_date, status)) AS hash_diff, NULL AS link_hash_key,
    NULL AS agent_hash_key
FROM policy_events
WHERE policy_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY policy_id, event_timestamp
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
UNION ALL
SELECT 'link_policy_agent', md5(policy_id), NULL, NULL, NULL, NULL, NULL,
    md5(concat_ws('||', policy_id, agent_id)), md5(agent_id)
FROM policy_events
WHERE policy_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY concat_ws('||', policy_id, agent_id)
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
