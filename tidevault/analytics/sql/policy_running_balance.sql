SELECT booking_id, policy_id, currency, transaction_date, row_number() OVER account AS entry_no,
    cents AS amount_cents, (sum(cents) OVER account)::BIGINT AS balance_cents
FROM current_bookings
WHERE policy_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW account AS (PARTITION BY policy_id, currency ORDER BY transaction_date, booking_id)
