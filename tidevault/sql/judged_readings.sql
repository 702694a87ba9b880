SELECT *,
    CASE
        WHEN check_type IN ('null_rate', 'referential_integrity') THEN actual <= threshold
        WHEN check_type = 'row_count_min' THEN actual >= trunc(threshold)
        WHEN check_type = 'row_count_max' THEN actual <= trunc(threshold)
        ELSE true
    END AS passed
FROM check_readings
