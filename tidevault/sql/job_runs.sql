SELECT catalog_name, job_name, run_id, min(start_time) AS started, max(end_time) AS ended,
    bool_or(status = 'FAILED') AS failed, coalesce(sum(records_inserted), 0) AS inserted
FROM (SELECT DISTINCT * FROM run_reports)
GROUP BY ALL
