SELECT table_name, column_name, ref_id, count(*) AS row_estimate,
    (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_rows
FROM reference_values
GROUP BY table_name, column_name, ref_id
QUALIFY 100 * row_estimate >= total_rows
