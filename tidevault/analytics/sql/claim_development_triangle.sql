WITH placed AS (
    SELECT *,
        CASE WHEN isfinite(claim_amount) THEN round(claim_amount * 100)::BIGINT ELSE 0 END AS cents,
        date_trunc('quarter', first_value(claim_date) OVER (
            PARTITION BY claim_id ORDER BY event_timestamp DESC))::DATE AS loss_quarter
    FROM claim_versions
), valued AS (
    SELECT *
    FROM placed
    JOIN generate_series(TIMESTAMPTZ '2023-04-01', TIMESTAMPTZ '2025-01-01', INTERVAL 3 MONTHS)
        AS quarters(midnight) ON event_timestamp < midnight
    WHERE loss_quarter IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY claim_id, midnight ORDER BY event_timestamp DESC)
)
SELECT loss_quarter, midnight::DATE AS valuation_date, count(*) AS reported_claims,
    sum(if(claim_status = 'REJECTED', 0, cents))::BIGINT AS incurred_cents,
    sum(if(claim_status = 'PAID', cents, 0))::BIGINT AS paid_cents
FROM valued
GROUP BY ALL
