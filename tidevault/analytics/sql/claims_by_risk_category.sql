WITH assessed AS (
    SELECT fraud_flag, cents, risk_score,
        if(risk_id IS NULL, 'UNASSESSED',
            coalesce(nullif(upper(trim(risk_category, ' ')), ''), 'UNKNOWN')) AS category
    FROM current_claims c
    LEFT JOIN current_risks r ON r.policy_id = c.policy_id AND assessment_date <= claim_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id ORDER BY assessment_date DESC, risk_id DESC)
)
SELECT category AS risk_category, count(*) AS claim_count,
    count(*) FILTER (fraud_flag) AS fraud_claims, sum(cents)::BIGINT AS claim_cents,
    avg(risk_score) AS mean_risk_score
FROM assessed
GROUP BY ALL
