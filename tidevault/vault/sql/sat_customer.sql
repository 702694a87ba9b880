SELECT md5(id) AS customer_hash_key, name, email, phone, address,
    event_type, event_id, event_timestamp AS load_date, hash_diff, 'KAFKA' AS record_source
FROM satellite_versions
WHERE entity = 'customer'
