WITH described AS (
    SELECT *,
        NOT regexp_matches(column_name, '(amount|score|years|flag|date|timestamp)$') AS is_text
    FROM event_columns
    WHERE column_name NOT LIKE 'kafka%'
)
SELECT table_name, column_name, row_count, row_count - count(text) AS null_count,
    null_count / greatest(row_count, 1) AS null_rate,
    count(DISTINCT if(NOT is_text AND text = '-0.0', '0.0', text)) AS distinct_count,
    if(is_text, count(*) FILTER (trim(text, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(text)), NULL)::INT AS max_length
FROM described LEFT JOIN event_cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, is_text
