SELECT md5(id) AS booking_hash_key, transaction_type, amount, currency, transaction_date,
    event_type, event_id, event_timestamp AS load_date, hash_diff, 'KAFKA' AS record_source
FROM satellite_versions
WHERE entity = 'booking'
