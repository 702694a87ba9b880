SELECT table_name, column_name, target, id, kafka_timestamp,
    CASE target WHEN 'policy' THEN policy_id WHEN 'customer' THEN customer_id ELSE agent_id END
        AS ref_id
FROM all_events JOIN reference_columns USING (entity)
WHERE ref_id IS NOT NULL
