SELECT hash_key AS booking_hash_key, business_key AS booking_id, measure AS amount,
    policy_hash_key, load_date
FROM gold_facts
WHERE table_name = 'fact_bookings'
