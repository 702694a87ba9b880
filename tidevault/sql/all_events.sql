-- The six event tables in one. A column of another entity is null.
SELECT 'agent' AS entity, agent_id AS id, * FROM agent_events
UNION ALL BY NAME
SELECT 'customer' AS entity, customer_id AS id, * FROM customer_events
UNION ALL BY NAME
SELECT 'booking' AS entity, booking_id AS id, 'link_booking_policy' AS link_table,
    concat_ws('||', booking_id, policy_id) AS link_text, *
FROM booking_events
UNION ALL BY NAME
SELECT 'claim' AS entity, claim_id AS id, 'link_claim_policy' AS link_table,
    concat_ws('||', claim_id, policy_id) AS link_text, *
FROM claim_events
UNION ALL BY NAME
SELECT 'policy' AS entity, policy_id AS id, 'link_policy_customer_agent' AS link_table,
    concat_ws('||', policy_id, customer_id, agent_id) AS link_text, *
FROM policy_events
UNION ALL BY NAME
SELECT 'risk' AS entity, risk_id AS id, 'link_risk_policy' AS link_table,
    concat_ws('||', risk_id, policy_id) AS link_text, *
FROM risk_events
