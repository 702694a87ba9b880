WITH first_build AS (
    SELECT policy_id, (policy_type, premium_amount, start_date, end_date, status) AS terms
    FROM policy_events
    WHERE kafka_timestamp < '2024-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY policy_id
        ORDER BY event_timestamp DESC NULLS LAST,
            kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
)
SELECT md5(policy_id) AS policy_hash_key, policy_id, policy_type, premium_amount, start_date,
    end_date, status, event_timestamp AS load_date,
    CASE
        WHEN first_build.policy_id IS NULL THEN 'NEW'
        WHEN terms IS DISTINCT FROM (policy_type, premium_amount, start_date, end_date, status)
            THEN 'CHANGED'
        ELSE 'SAME'
    END AS change_type
FROM current_policies LEFT JOIN first_build USING (policy_id)
