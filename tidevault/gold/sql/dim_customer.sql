SELECT md5(customer_id) AS customer_hash_key, customer_id,
    name, email, phone, address, event_timestamp AS load_date
FROM current_customers
