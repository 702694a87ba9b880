SELECT kafka_partition, kafka_offset, kafka_timestamp, claim_id, policy_id, claim_amount,
    claim_date, claim_status, fraud_flag, event_id, event_timestamp, event_type,
    CASE WHEN (doc IS NULL OR bad_fields IS NOT NULL) AND regexp_matches(raw_json, '\S')
        THEN raw_json END AS _rescued_data
FROM typed_messages
WHERE topic = 'claims'
