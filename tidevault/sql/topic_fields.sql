-- Each topic's payload fields, its id first. No job is configured for payments.
SELECT topic, entity, own || ['event_id', 'event_timestamp', 'event_type'] AS fields,
    topic <> 'payments' AS configured
FROM (VALUES
    ('agents', 'agent', ['agent_id', 'name', 'region', 'experience_years']),
    ('booking_line', 'booking',
        ['booking_id', 'policy_id', 'transaction_type', 'amount', 'currency', 'transaction_date']),
    ('claims', 'claim',
        ['claim_id', 'policy_id', 'claim_amount', 'claim_date', 'claim_status', 'fraud_flag']),
    ('customers', 'customer', ['customer_id', 'name', 'email', 'phone', 'address']),
    ('policies', 'policy',
        ['policy_id', 'customer_id', 'agent_id', 'policy_type', 'premium_amount', 'start_date',
         'end_date', 'status']),
    ('risk_assessment', 'risk',
        ['risk_id', 'policy_id', 'risk_score', 'risk_category', 'assessment_date']),
    ('payments', 'payment',
        ['payment_id', 'policy_id', 'amount', 'currency', 'payment_date', 'status'])
) AS listed(topic, entity, own)
