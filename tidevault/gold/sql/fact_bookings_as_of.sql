SELECT booking_id, b.policy_id, transaction_date, amount, currency,
    p.event_timestamp AS policy_load_date, customer_id, agent_id
FROM current_bookings b
ASOF LEFT JOIN policy_versions p
    ON b.policy_id = p.policy_id AND b.transaction_date >= p.event_timestamp
