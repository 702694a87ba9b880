WITH candidates AS (
    SELECT *, false AS from_file FROM agent_events WHERE agent_id IS NOT NULL
    UNION ALL BY NAME
    SELECT cells[1] AS agent_id, cells[2] AS name, cells[3] AS region,
        if(regexp_full_match(cells[4], '[+-]?\d+'), TRY_CAST(cells[4] AS INT), NULL)
            AS experience_years,
        event_timestamp, landed_at, file_name, line_no, true AS from_file
    FROM extract_lines
    WHERE topic = 'agents' AND verdict = 'accepted'
)
SELECT md5(agent_id) AS agent_hash_key, agent_id, name, region, experience_years,
    event_timestamp AS load_date, from_file
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY agent_id
    ORDER BY event_timestamp DESC NULLS LAST, from_file,
        kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC,
        landed_at DESC, file_name DESC, line_no DESC)
