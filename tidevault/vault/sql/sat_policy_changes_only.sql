WITH compared AS (
    SELECT *, row_number() OVER timeline AS n, count(*) OVER (PARTITION BY policy_id) AS versions,
        concat_ws(',',
            if(policy_type IS DISTINCT FROM lag(policy_type) OVER timeline,
                'policy_type', NULL),
            if(premium_amount IS DISTINCT FROM lag(premium_amount) OVER timeline,
                'premium_amount', NULL),
            if(start_date IS DISTINCT FROM lag(start_date) OVER timeline,
                'start_date', NULL),
            if(end_date IS DISTINCT FROM lag(end_date) OVER timeline,
                'end_date', NULL),
            if(status IS DISTINCT FROM lag(status) OVER timeline,
                'status', NULL)
        ) AS differing
    FROM policy_versions
    WINDOW timeline AS (PARTITION BY policy_id ORDER BY event_timestamp)
)
SELECT policy_id, event_timestamp AS load_date, policy_type, premium_amount, start_date, end_date,
    status, if(n = 1, NULL, differing) AS changed_fields,
    coalesce(lead(n) OVER (PARTITION BY policy_id ORDER BY n), versions + 1) - n
        AS versions_covered
FROM compared
WHERE n = 1 OR differing <> ''
