WITH RECURSIVE edges AS (
    SELECT DISTINCT trim(piece, ' ') AS source, trim(target_table, ' ') AS target
    FROM (SELECT *, unnest(string_split(source_table, ',')) AS piece FROM run_reports)
    WHERE status = 'SUCCESS' AND source <> '' AND target <> ''
), walks AS (
    SELECT source AS upstream, target AS downstream, 1 AS hops FROM edges
    UNION
    SELECT upstream, target, hops + 1
    FROM walks JOIN edges ON source = downstream
    WHERE hops < (SELECT count(DISTINCT target) FROM edges)
)
SELECT upstream, downstream, min(hops) AS hops
FROM walks
WHERE upstream <> downstream
GROUP BY ALL
