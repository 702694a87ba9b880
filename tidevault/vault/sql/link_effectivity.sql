WITH openings AS (
    SELECT * FROM policy_versions
    QUALIFY [customer_id, agent_id] IS DISTINCT FROM
        lag([customer_id, agent_id]) OVER (PARTITION BY policy_id ORDER BY event_timestamp)
)
SELECT policy_id, (row_number() OVER timeline)::INT AS period_no, customer_id, agent_id,
    event_timestamp AS effective_from, lead(event_timestamp) OVER timeline AS effective_to,
    effective_to IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY policy_id ORDER BY event_timestamp)
