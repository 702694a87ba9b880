WITH events AS (
    SELECT *, (kafka_timestamp, kafka_partition, kafka_offset, is_message) AS arrival,
        concat_ws('||', name, region, experience_years, email, phone, address, transaction_type,
            policy_type, amount, claim_amount, premium_amount, risk_score, currency,
            transaction_date, claim_date, claim_status, fraud_flag, start_date, end_date, status,
            risk_category, assessment_date, event_type, event_id) AS content
    FROM flattened_events
), keyed AS (
    SELECT 'hub_' || entity AS table_name, id AS key, NULL AS time, '' AS content, id, arrival,
        is_message
    FROM events
    UNION ALL
    SELECT 'sat_' || entity, id, event_timestamp, content, id, arrival, is_message FROM events
    UNION ALL
    SELECT link_table, link_text, NULL, '', id, arrival, is_message FROM events
), per_key AS (
    SELECT table_name, id IS NULL AS rejected, count(*) FILTER (is_message) AS messages,
        bool_and(is_message) AS is_new,
        arg_max(content, arrival) <> arg_max(content, arrival) FILTER (NOT is_message) AS changed
    FROM keyed
    GROUP BY table_name, key, time, rejected
)
SELECT table_name, coalesce(sum(messages), 0)::BIGINT AS records_in,
    coalesce(sum(messages) FILTER (rejected), 0)::BIGINT AS records_rejected,
    count(*) FILTER (is_new AND NOT rejected) AS records_inserted,
    count(*) FILTER (changed AND NOT rejected) AS records_updated,
    records_in - records_inserted - records_updated AS records_skipped,
    count(*) FILTER (NOT rejected) AS rows_total
FROM vault_tables LEFT JOIN per_key USING (table_name)
GROUP BY table_name
