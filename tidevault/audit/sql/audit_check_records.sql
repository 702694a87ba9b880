SELECT run_id, job_name, layer, topic, table_name, column_name, check_type, severity,
    threshold::VARCHAR AS threshold, printf('%.6f', actual)::DOUBLE::VARCHAR AS actual, passed,
    checked_at
FROM judged_readings
