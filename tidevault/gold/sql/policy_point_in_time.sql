WITH valid AS (
    SELECT *
    FROM policy_versions
    JOIN generate_series(TIMESTAMPTZ '2023-02-01', TIMESTAMPTZ '2025-01-01', INTERVAL 1 MONTH)
        AS months(midnight) ON event_timestamp <= midnight
    QUALIFY 1 = row_number() OVER (PARTITION BY policy_id, midnight ORDER BY event_timestamp DESC)
)
SELECT midnight::DATE AS snapshot_date, policy_id, p.event_timestamp AS policy_load_date, status,
    p.customer_id, c.event_timestamp AS customer_load_date,
    p.agent_id, a.event_timestamp AS agent_load_date
FROM valid p
ASOF LEFT JOIN customer_versions c
    ON p.customer_id = c.customer_id AND midnight >= c.event_timestamp
ASOF LEFT JOIN agent_events a ON p.agent_id = a.agent_id AND midnight >= a.event_timestamp
