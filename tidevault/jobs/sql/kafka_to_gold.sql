WITH flattened AS (
    SELECT *, false AS is_message FROM all_events WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_message FROM typed_messages WHERE id IS NOT NULL
), latest AS (
    SELECT claim_id, claim_amount, event_timestamp
    FROM flattened
    WHERE entity = 'claim'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id
        ORDER BY event_timestamp DESC NULLS LAST,
            kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, is_message DESC)
)
SELECT md5(claim_id) AS claim_hash_key, claim_id, claim_amount,
    if(policy_id IN (SELECT id FROM flattened WHERE entity = 'policy'), md5(policy_id), NULL)
        AS policy_hash_key,
    event_timestamp AS load_date
FROM latest JOIN (SELECT DISTINCT claim_id, policy_id FROM flattened) USING (claim_id)
