WITH numbered AS (
    SELECT *, row_number() OVER history AS n, lag(passed) OVER history AS passed_before,
        bool_or(passed) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS passes_again
    FROM (SELECT DISTINCT * FROM judged_readings)
    WINDOW history AS (
        PARTITION BY table_name, column_name, check_type
        ORDER BY checked_at, run_id, actual, threshold)
)
SELECT table_name, column_name, check_type, count(*) AS readings,
    count(*) FILTER (NOT passed) AS failures,
    count(*) FILTER (NOT passed AND passed_before) AS regressions,
    arg_max(actual, n) AS last_actual, arg_max(passed, n) AS last_passed,
    min(checked_at) FILTER (NOT passes_again) AS failing_since
FROM numbered
GROUP BY ALL
