SELECT claim_id, policy_id, claim_date, cents AS claim_cents, claim_status,
    min(claim_id) OVER loss AS first_claim_id, count(*) OVER loss AS claims_for_loss
FROM current_claims
WHERE policy_id IS NOT NULL AND claim_date IS NOT NULL AND cents > 0
WINDOW loss AS (PARTITION BY policy_id, claim_date, cents)
QUALIFY claims_for_loss > 1
