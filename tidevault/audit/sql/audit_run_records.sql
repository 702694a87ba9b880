SELECT run_id, job_name, layer, topic, entity, status, start_time, end_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_secs,
    records_in, records_inserted, records_updated,
    CASE WHEN records_in IS NOT NULL THEN
        greatest(records_in - coalesce(records_inserted, 0) - coalesce(records_updated, 0), 0)
    END AS records_skipped,
    source_table, target_table, run_type, job_id, job_run_id, catalog_name, env,
    nullif(error_message[:2000], '') AS error_message
FROM run_reports
