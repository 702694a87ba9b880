WITH missing AS (
    SELECT table_name, column_name, target, ref_id AS missing_id, count(DISTINCT id) AS referrers,
        min(kafka_timestamp) AS first_seen
    FROM reference_values r
    WHERE id IS NOT NULL
        AND NOT EXISTS (FROM all_events e WHERE e.entity = r.target AND e.id = r.ref_id)
    GROUP BY ALL
)
SELECT table_name, column_name, missing_id, referrers, first_seen, min(id) AS likely_id
FROM missing LEFT JOIN all_events
    ON entity = target
    AND translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(
            trim(missing_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
