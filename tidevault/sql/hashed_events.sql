-- The events with an id, and their change hash. Nulls are skipped, so one list of attributes
-- serves all entities. Each has at most one double, which is printed as the JVM prints it.
WITH printed AS (
    SELECT *,
        coalesce(amount, claim_amount, premium_amount, risk_score) AS number,
        trim(regexp_replace(split_part(number::VARCHAR, 'e', 1), '[-.]', '', 'g'), '0') AS digits,
        CASE
            WHEN isnan(number) THEN 'NaN'
            WHEN isinf(number) THEN if(number < 0, '-Infinity', 'Infinity')
            WHEN number = 0 OR (abs(number) >= 0.001 AND abs(number) < 1e7) THEN number::VARCHAR
            ELSE if(number < 0, '-', '') || digits[1] || '.' || if(digits[2:] = '', '0', digits[2:])
                || 'E' || split_part(printf('%.16e', number), 'e', 2)::INT
        END AS number_text
    FROM all_events
    WHERE id IS NOT NULL
)
SELECT *, md5(concat_ws('||',
    name, region, experience_years, email, phone, address, transaction_type, policy_type,
    number_text, currency, transaction_date::TIMESTAMP, claim_date, claim_status, fraud_flag,
    start_date, end_date, status, risk_category, assessment_date, event_type, event_id
)) AS hash_diff
FROM printed
