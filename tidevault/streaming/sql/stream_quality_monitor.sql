SELECT topic, kafka_timestamp::DATE AS arrival_date, count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS tombstones,
    count(*) FILTER (msg_value IS NOT NULL AND doc IS NULL) AS malformed,
    count(*) FILTER (doc IS NOT NULL AND id IS NULL) AS missing_ids,
    (tombstones + malformed + missing_ids) / messages AS null_id_rate,
    null_id_rate = 0 AS passed
FROM json_messages
WHERE topic <> 'payments'
GROUP BY topic, arrival_date
