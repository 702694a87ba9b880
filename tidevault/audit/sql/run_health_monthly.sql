SELECT catalog_name, job_name, date_trunc('month', started)::DATE AS run_month, count(*) AS runs,
    count(*) FILTER (failed) AS failed_runs, sum(inserted)::BIGINT AS records_inserted,
    median(secs) AS median_secs, max(secs) AS max_secs
FROM (SELECT *, (epoch_us(ended) - epoch_us(started)) / 1e6 AS secs FROM job_runs)
GROUP BY ALL
