SELECT md5(customer_id) AS customer_hash_key, customer_id,
    (row_number() OVER timeline)::INT AS version_no, name, email, phone, address,
    event_timestamp AS valid_from, lead(event_timestamp) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM customer_versions
WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_timestamp)
