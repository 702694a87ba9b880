SELECT t.table_name, target || '_hash_key' AS column_name, count(id) AS link_rows,
    link_rows - count(CASE target
        WHEN 'policy' THEN policy_key WHEN 'customer' THEN customer_key ELSE agent_key END)
        AS orphans,
    link_rows - count(CASE target
        WHEN 'policy' THEN policy_id WHEN 'customer' THEN customer_id ELSE agent_id END)
        AS null_refs,
    orphans / greatest(link_rows, 1) AS orphan_rate, 'WARNING' AS severity,
    orphan_rate <= 0.05::DOUBLE AS passed
FROM reference_columns
JOIN vault_tables t USING (entity)
LEFT JOIN link_combinations USING (entity)
WHERE t.table_name LIKE 'link%'
GROUP BY t.table_name, target
