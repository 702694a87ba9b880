-- One row per message and field of its topic; fits is null for a missing or null field.
SELECT *, json_extract_string(doc, '/' || field) AS text, json_type(doc, '/' || field) AS kind,
    CASE
        WHEN text IS NULL THEN NULL
        WHEN field IN ('event_timestamp', 'transaction_date') THEN
            TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
                text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d(:?\d\d)?)?')
        WHEN field LIKE '%date' THEN
            TRY_CAST(text AS DATE) IS NOT NULL AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
        WHEN field LIKE '%amount' OR field = 'risk_score' THEN
            kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN field = 'experience_years' THEN
            kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS INT) IS NOT NULL
        WHEN field = 'fraud_flag' THEN kind = 'BOOLEAN'
        ELSE true
    END AS fits
FROM (SELECT *, unnest(fields) AS field FROM json_messages)
