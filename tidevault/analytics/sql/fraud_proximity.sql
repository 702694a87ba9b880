WITH RECURSIVE shared AS (
    SELECT * FROM customer_contacts
    UNION
    SELECT customer_id, 'policy ' || policy_id FROM policy_events WHERE customer_id IS NOT NULL
), reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM policy_events
    WHERE customer_id IS NOT NULL
        AND policy_id IN (SELECT policy_id FROM current_claims WHERE fraud_flag)
    UNION ALL
    SELECT customer_id, min(hops) + 1, min(nearest_source)
    FROM (
        SELECT contact, min(hops) AS hops, min(nearest_source) AS nearest_source
        FROM reached JOIN shared USING (customer_id)
        GROUP BY contact
    )
    JOIN shared USING (contact)
    WHERE customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY customer_id
)
SELECT * FROM reached
