-- Each booking, claim and risk assessment with every policy that it was ever tied to.
SELECT DISTINCT entity, id, policy_id,
    if(policy_id IN (SELECT policy_id FROM policy_events), md5(policy_id), NULL) AS policy_key
FROM all_events
WHERE id IS NOT NULL AND entity IN ('booking', 'claim', 'risk')
