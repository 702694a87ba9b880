SELECT customer_id,
    'email ' || translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
FROM customer_events
WHERE customer_id IS NOT NULL AND contains(email, '@')
UNION
SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
FROM customer_events
WHERE customer_id IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
