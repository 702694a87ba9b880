WITH per_key AS (
    SELECT table_name, business_key, count(*) AS n,
        count(*) FILTER (coalesce(policy_hash_key, customer_hash_key || agent_hash_key) IS NULL)
            AS unresolved
    FROM gold_facts
    GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS fact_rows, count(n) AS business_keys,
    count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
    coalesce(sum(unresolved), 0)::BIGINT AS unresolved_rows, fact_rows >= 1 AS has_rows,
    fact_rows = business_keys AS grain_ok
FROM (SELECT unnest(['fact_claims', 'fact_bookings', 'fact_policies']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
