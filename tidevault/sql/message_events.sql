-- The configured topics' messages in the shape of the stored events.
SELECT *,
    CASE
        WHEN entity = 'policy' THEN 'link_policy_customer_agent'
        WHEN entity IN ('booking', 'claim', 'risk') THEN 'link_' || entity || '_policy'
    END AS link_table,
    concat_ws('||', booking_id, claim_id, risk_id, policy_id, customer_id, agent_id) AS link_text
FROM (
    SELECT * EXCLUDE (topic, timestamp_type, msg_key, msg_value, fields, configured, raw_json, doc,
        bad_fields, payment_date)
    FROM typed_messages
    WHERE configured
)
