-- The least id spreads from contact to contact until no customer learns of a lesser one.
WITH RECURSIVE labels(customer_id, master_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM customer_events WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (
        SELECT contact, min(master_id) AS offered
        FROM labels JOIN customer_contacts USING (customer_id)
        GROUP BY contact
    )
    JOIN customer_contacts USING (contact)
    JOIN recurring.labels held USING (customer_id)
    WHERE offered < held.master_id
    GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY master_id) AS group_size FROM labels
