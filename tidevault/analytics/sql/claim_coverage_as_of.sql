SELECT claim_id, c.policy_id, claim_date, p.event_timestamp AS policy_load_date,
    status AS policy_status,
    CASE
        WHEN claim_date IS NULL THEN 'NO_DATE'
        WHEN NOT EXISTS (FROM policy_events WHERE policy_id = c.policy_id) THEN 'UNKNOWN_POLICY'
        WHEN p.policy_id IS NULL THEN 'NO_VERSION'
        WHEN claim_date < start_date OR claim_date > end_date THEN 'OUTSIDE_TERM'
        WHEN status IS DISTINCT FROM 'ACTIVE' THEN 'NOT_ACTIVE'
        ELSE 'COVERED'
    END AS verdict
FROM current_claims c
LEFT JOIN policy_versions p ON p.policy_id = c.policy_id AND p.event_timestamp::DATE <= claim_date
QUALIFY 1 = row_number() OVER (PARTITION BY claim_id ORDER BY p.event_timestamp DESC)
