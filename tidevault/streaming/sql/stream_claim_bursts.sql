WITH reports AS (
    SELECT *, coalesce(
        event_timestamp > INTERVAL 168 HOURS
            + lag(event_timestamp) OVER (PARTITION BY policy_id ORDER BY event_timestamp),
        true) AS opens
    FROM (
        SELECT DISTINCT policy_id, claim_id, event_timestamp
        FROM claim_events
        WHERE event_type = 'CLAIM_CREATED'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT policy_id, min(event_timestamp) AS burst_start, max(event_timestamp) AS burst_end,
    count(DISTINCT claim_id) AS claim_count
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY policy_id ORDER BY event_timestamp) AS burst
    FROM reports
)
GROUP BY policy_id, burst
HAVING claim_count >= 3
