SELECT * EXCLUDE (
        timestamp_type, msg_value, entity, fields, configured, doc, id, bad_fields, payment_date)
    REPLACE (decode(msg_key) AS msg_key)
FROM typed_messages
WHERE configured
