SELECT DISTINCT *
FROM (
    SELECT c.kafka_partition, c.kafka_offset,
        unnest([
            if(p.policy_id IS NULL, 'UNKNOWN_POLICY', NULL),
            if(claim_date < start_date OR claim_date > end_date, 'OUTSIDE_TERM', NULL),
            if(claim_date - start_date BETWEEN 0 AND 29, 'EARLY', NULL),
            if(claim_amount > 5 * premium_amount, 'LARGE', NULL)
        ]) AS alert,
        claim_id, c.policy_id, claim_amount
    FROM claim_events c LEFT JOIN current_policies p USING (policy_id)
    WHERE claim_id IS NOT NULL AND c.event_type = 'CLAIM_CREATED'
)
WHERE alert IS NOT NULL
