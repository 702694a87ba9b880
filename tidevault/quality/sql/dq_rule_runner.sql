WITH counted AS (
    SELECT *,
        (SELECT max(row_count) FROM event_columns WHERE table_name = r.table_name) AS n,
        EXISTS (FROM event_columns WHERE table_name = r.table_name AND column_name = r.column_name)
            AS has_column,
        EXISTS (FROM event_columns WHERE table_name = r.ref_table AND column_name = r.ref_column)
            AS has_target,
        (SELECT count(*) FROM event_cells
            WHERE table_name = r.table_name AND column_name = r.column_name) AS filled,
        (SELECT count(*)
            FROM event_cells own JOIN (SELECT DISTINCT * FROM event_cells) other USING (text)
            WHERE own.table_name = r.table_name AND own.column_name = r.column_name
                AND other.table_name = r.ref_table AND other.column_name = r.ref_column) AS resolved
    FROM quality_rules r
), measured AS (
    SELECT rule_id, table_name, check_type, coalesce(threshold, 0) AS threshold,
        coalesce(severity, 'WARNING') AS severity,
        CASE
            WHEN check_type IN ('row_count_min', 'row_count_max') THEN n
            WHEN check_type = 'null_rate' AND has_column THEN (n - filled) / greatest(n, 1)
            WHEN check_type = 'referential_integrity' AND has_column AND has_target
                THEN (n - resolved) / greatest(n, 1)
        END AS reading
    FROM counted
)
SELECT * EXCLUDE (reading), coalesce(reading, 0) AS actual,
    CASE
        WHEN reading IS NULL THEN 'SKIPPED'
        WHEN check_type = 'row_count_min' THEN if(reading >= trunc(threshold), 'PASS', 'FAIL')
        WHEN check_type = 'row_count_max' THEN if(reading <= trunc(threshold), 'PASS', 'FAIL')
        ELSE if(reading <= threshold, 'PASS', 'FAIL')
    END AS outcome
FROM measured
