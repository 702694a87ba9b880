WITH steps AS (
    SELECT topic, schema_version AS newer,
        lag(schema_version) OVER (PARTITION BY topic ORDER BY schema_version) AS older
    FROM (SELECT DISTINCT topic, schema_version FROM schema_versions)
    QUALIFY older IS NOT NULL
), compared AS (
    SELECT topic, newer, field_name,
        max(field_type) FILTER (schema_version = older) AS old_type,
        max(field_type) FILTER (schema_version = newer) AS new_type
    FROM steps JOIN schema_versions USING (topic)
    GROUP BY topic, newer, field_name
)
SELECT topic, newer AS schema_version, field_name,
    CASE
        WHEN old_type IS NULL THEN 'FIELD_ADDED'
        WHEN new_type IS NULL THEN 'FIELD_REMOVED'
        ELSE 'TYPE_CHANGED'
    END AS change_type,
    old_type, new_type
FROM compared
WHERE old_type IS DISTINCT FROM new_type
