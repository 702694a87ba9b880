SELECT md5(agent_id) AS agent_hash_key, agent_id,
    name, region, experience_years, event_timestamp AS load_date
FROM current_agents
