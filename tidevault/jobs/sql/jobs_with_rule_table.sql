WITH marked AS (
    SELECT *, id IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY entity, link_text, id IS NULL
            ORDER BY kafka_timestamp, kafka_partition, kafka_offset, is_message) AS is_link
    FROM flattened_events
), cells AS (
    SELECT entity || '_events' AS table_name, column_name, text, is_link::BOOLEAN AS is_link
    FROM (SELECT COLUMNS(* EXCLUDE (id, link_table, link_text, is_message))::VARCHAR FROM marked)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (entity, is_link))))
), ids AS (
    SELECT DISTINCT entity || '_events' AS table_name, id FROM marked
), measured AS (
    SELECT rule_id, if(check_type = 'referential_integrity', 'rdv', 'flatten') AS layer, check_type,
        coalesce(threshold, 0) AS threshold, coalesce(severity, 'WARNING') AS severity,
        CASE
            WHEN r.table_name NOT IN (SELECT entity || '_events' FROM entities) THEN NULL
            WHEN check_type IN ('row_count_min', 'row_count_max')
                THEN (SELECT count(*) FROM marked WHERE entity || '_events' = r.table_name)
            WHEN check_type = 'null_rate' AND EXISTS (FROM event_columns
                    WHERE table_name = r.table_name AND column_name = r.column_name)
                THEN (SELECT count(*) FILTER (text IS NULL) / greatest(count(*), 1) FROM cells
                    WHERE table_name = r.table_name AND column_name = r.column_name)
            WHEN check_type = 'referential_integrity'
                AND EXISTS (FROM reference_columns
                    WHERE table_name = r.table_name AND column_name = r.column_name)
                AND EXISTS (FROM entities
                    WHERE entity || '_events' = r.ref_table AND entity || '_id' = r.ref_column)
                THEN (SELECT count(*) FILTER (NOT EXISTS (FROM ids
                        WHERE ids.table_name = r.ref_table AND id = text)) / greatest(count(*), 1)
                    FROM cells
                    WHERE is_link AND table_name = r.table_name AND column_name = r.column_name)
        END AS reading
    FROM quality_rules r
)
SELECT * EXCLUDE (reading), coalesce(reading, 0) AS actual,
    CASE
        WHEN reading IS NULL THEN 'SKIPPED'
        WHEN check_type = 'row_count_min' THEN if(reading >= trunc(threshold), 'PASS', 'FAIL')
        WHEN check_type = 'row_count_max' THEN if(reading <= trunc(threshold), 'PASS', 'FAIL')
        ELSE if(reading <= threshold, 'PASS', 'FAIL')
    END AS outcome
FROM measured
