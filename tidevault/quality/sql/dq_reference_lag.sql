WITH named AS (
    SELECT table_name, column_name, target, id, ref_id, min(kafka_timestamp) AS asked
    FROM reference_values
    WHERE id IS NOT NULL
    GROUP BY ALL
), targets AS (
    SELECT entity AS target, id AS ref_id, min(kafka_timestamp) AS came FROM all_events GROUP BY ALL
), waits AS (
    SELECT *, (epoch_us(came) - epoch_us(asked)) / 1e6 AS secs
    FROM named LEFT JOIN targets USING (target, ref_id)
)
SELECT table_name, column_name, count(id) AS pairs, count(*) FILTER (secs <= 0) AS on_time,
    count(*) FILTER (secs > 0) AS waited, count(id) - count(secs) AS never_came,
    avg(secs) FILTER (secs > 0) AS mean_wait_secs, max(secs) FILTER (secs > 0) AS max_wait_secs
FROM reference_columns LEFT JOIN waits USING (table_name, column_name)
GROUP BY ALL
