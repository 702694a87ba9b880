WITH held AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (status = 'ACTIVE') AS active,
        sum(cents)::BIGINT AS cents
    FROM current_policies
    GROUP BY ALL
), claimed AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (fraud_flag) AS frauds,
        sum(c.cents)::BIGINT AS cents
    FROM current_claims c JOIN current_policies USING (policy_id)
    GROUP BY ALL
), booked AS (
    SELECT customer_id, count(*) AS n, max(transaction_date) AS last_transaction
    FROM current_bookings JOIN current_policies USING (policy_id)
    GROUP BY ALL
), assessed AS (
    SELECT customer_id, max(risk_score) AS max_risk_score
    FROM current_risks JOIN current_policies USING (policy_id)
    GROUP BY ALL
)
SELECT customer_id, name, coalesce(held.n, 0) AS policy_count,
    coalesce(active, 0) AS active_policies, coalesce(held.cents, 0) AS premium_cents,
    coalesce(claimed.n, 0) AS claim_count, coalesce(frauds, 0) AS fraud_claims,
    coalesce(claimed.cents, 0) AS claim_cents, coalesce(booked.n, 0) AS booking_count,
    last_transaction, max_risk_score
FROM current_customers
LEFT JOIN held USING (customer_id)
LEFT JOIN claimed USING (customer_id)
LEFT JOIN booked USING (customer_id)
LEFT JOIN assessed USING (customer_id)
