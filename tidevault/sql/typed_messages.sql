WITH gathered AS (
    SELECT topic, kafka_partition, kafka_offset,
        map_from_entries(list((field, if(fits, text, NULL)))) AS texts,
        string_agg(field, ',' ORDER BY field) FILTER (NOT fits) AS bad_fields
    FROM message_fields
    GROUP BY ALL
)
SELECT m.*, bad_fields,
    texts['agent_id'] AS agent_id,
    texts['booking_id'] AS booking_id,
    texts['claim_id'] AS claim_id,
    texts['customer_id'] AS customer_id,
    texts['policy_id'] AS policy_id,
    texts['risk_id'] AS risk_id,
    texts['name'] AS name,
    texts['region'] AS region,
    texts['experience_years']::INT AS experience_years,
    texts['transaction_type'] AS transaction_type,
    texts['amount']::DOUBLE AS amount,
    texts['currency'] AS currency,
    texts['transaction_date']::TIMESTAMPTZ AS transaction_date,
    texts['claim_amount']::DOUBLE AS claim_amount,
    texts['claim_date']::DATE AS claim_date,
    texts['claim_status'] AS claim_status,
    texts['fraud_flag']::BOOLEAN AS fraud_flag,
    texts['email'] AS email,
    texts['phone'] AS phone,
    texts['address'] AS address,
    texts['policy_type'] AS policy_type,
    texts['premium_amount']::DOUBLE AS premium_amount,
    texts['start_date']::DATE AS start_date,
    texts['end_date']::DATE AS end_date,
    texts['status'] AS status,
    texts['risk_score']::DOUBLE AS risk_score,
    texts['risk_category'] AS risk_category,
    texts['assessment_date']::DATE AS assessment_date,
    texts['event_id'] AS event_id,
    texts['event_timestamp']::TIMESTAMPTZ AS event_timestamp,
    texts['event_type'] AS event_type,
    texts['payment_date']::DATE AS payment_date
FROM json_messages m JOIN gathered USING (topic, kafka_partition, kafka_offset)
