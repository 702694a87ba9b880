SELECT date_trunc('month', day)::DATE AS report_month, policy_type,
    count(DISTINCT policy_id) AS policy_count, count(*) AS exposure_days,
    fsum(if(isfinite(premium_amount), premium_amount, 0) / (end_date - start_date + 1))
        AS earned_premium
FROM current_policies
JOIN generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS period(day)
    ON day::DATE BETWEEN start_date AND end_date
GROUP BY ALL
