SELECT transaction_date::DATE AS booking_date, currency, count(*) AS booking_count,
    sum(greatest(cents, 0))::BIGINT AS inflow_cents, sum(least(cents, 0))::BIGINT AS outflow_cents
FROM current_bookings
WHERE transaction_date IS NOT NULL
GROUP BY ALL
