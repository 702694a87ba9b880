WITH entries AS (
    SELECT date_trunc('month', transaction_date)::DATE AS booking_month, b.cents,
        coalesce(nullif(upper(trim(currency, ' ')), ''), 'UNKNOWN') AS currency,
        coalesce(nullif(upper(trim(policy_type, ' ')), ''), 'UNKNOWN') AS policy_type,
        coalesce(upper(trim(transaction_type, ' ')), '') AS kind
    FROM current_bookings b LEFT JOIN current_policies USING (policy_id)
    WHERE transaction_date IS NOT NULL
)
SELECT booking_month, currency, policy_type, count(*) AS booking_count,
    sum(if(kind = 'PREMIUM', cents, 0))::BIGINT AS premium_cents,
    sum(if(kind = 'COMMISSION', cents, 0))::BIGINT AS commission_cents,
    sum(if(kind = 'REFUND', cents, 0))::BIGINT AS refund_cents,
    sum(if(kind = 'CLAIM_PAYOUT', cents, 0))::BIGINT AS payout_cents,
    sum(if(kind IN ('PREMIUM', 'COMMISSION', 'REFUND', 'CLAIM_PAYOUT'), 0, cents))::BIGINT
        AS other_cents,
    sum(cents)::BIGINT AS net_cents
FROM entries
GROUP BY ALL
