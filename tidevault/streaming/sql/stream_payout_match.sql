WITH payments AS (
    SELECT *
    FROM (
        SELECT DISTINCT claim_id, policy_id, event_timestamp AS paid_at, claim_amount
        FROM claim_events
        WHERE claim_status = 'PAID'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT p.*, count(DISTINCT b.booking_id) AS matches,
    first(b.booking_id ORDER BY transaction_date, b.booking_id) AS booking_id,
    min(transaction_date) AS booked_at
FROM payments p LEFT JOIN booking_events b
    ON b.booking_id IS NOT NULL AND transaction_type = 'CLAIM_PAYOUT'
    AND b.policy_id = p.policy_id AND amount = -claim_amount
    AND transaction_date BETWEEN paid_at AND paid_at + INTERVAL 168 HOURS
GROUP BY ALL
