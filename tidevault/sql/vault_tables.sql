-- The sixteen vault tables; entity and place give their loading order.
SELECT entity, 1 AS place, 'hub_' || entity AS table_name FROM entities
UNION ALL
SELECT entity, 2, 'sat_' || entity FROM entities
UNION ALL
VALUES ('booking', 3, 'link_booking_policy'), ('claim', 3, 'link_claim_policy'),
    ('policy', 3, 'link_policy_customer_agent'), ('risk', 3, 'link_risk_policy')
