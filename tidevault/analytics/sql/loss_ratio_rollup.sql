WITH book AS (
    SELECT coalesce(region, 'UNKNOWN') AS region, coalesce(policy_type, 'UNKNOWN') AS policy_type,
        p.cents AS premium, count(claim_id) AS claims, coalesce(sum(c.cents), 0) AS claimed
    FROM current_policies p
    LEFT JOIN current_agents a USING (agent_id)
    LEFT JOIN current_claims c
        ON c.policy_id = p.policy_id AND claim_status IS DISTINCT FROM 'REJECTED'
    GROUP BY p.policy_id, a.region, p.policy_type, p.cents
)
SELECT (grouping(region) + grouping(policy_type))::INT AS rollup_level, region, policy_type,
    count(*) AS policy_count, coalesce(sum(claims), 0)::BIGINT AS claim_count,
    coalesce(sum(premium), 0)::BIGINT AS premium_cents,
    coalesce(sum(claimed), 0)::BIGINT AS claim_cents,
    claim_cents / nullif(premium_cents, 0) AS loss_ratio
FROM book
GROUP BY ROLLUP (region, policy_type)
