WITH measured AS (
    SELECT entity, count(kafka_offset) AS n, if(n = 0, 0, (n - count(id)) / n) AS null_rate
    FROM entities LEFT JOIN all_events USING (entity)
    GROUP BY entity
)
SELECT entity || '_events' AS table_name, 'null_rate' AS check_type,
    entity || '_id' AS column_name, 'CRITICAL' AS severity, 0::DOUBLE AS threshold,
    null_rate AS actual, null_rate = 0 AS passed, null_rate = 0 AS table_ok
FROM measured
UNION ALL
SELECT entity || '_events', 'row_count_min', NULL, 'WARNING', 1, n, n >= 1, null_rate = 0
FROM measured
