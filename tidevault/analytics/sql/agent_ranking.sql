WITH books AS (
    SELECT region, agent_id, name, count(*) AS policy_count,
        count(DISTINCT customer_id) AS customer_count, sum(cents)::BIGINT AS premium_cents
    FROM current_policies JOIN current_agents USING (agent_id)
    WHERE status = 'ACTIVE' AND region IS NOT NULL
    GROUP BY ALL
)
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY premium_cents DESC, agent_id))::INT
        AS region_rank,
    * EXCLUDE (region),
    premium_cents / nullif(sum(premium_cents) OVER (PARTITION BY region), 0) AS region_share
FROM books
QUALIFY region_rank <= 10
