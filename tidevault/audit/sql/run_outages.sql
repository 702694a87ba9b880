WITH numbered AS (
    SELECT *, row_number() OVER (job ORDER BY started, run_id) AS n, count(*) OVER job AS runs,
        lag(failed, 1, false) OVER (job ORDER BY started, run_id) AS follows_failure
    FROM job_runs
    WINDOW job AS (PARTITION BY catalog_name, job_name)
)
SELECT a.catalog_name, a.job_name, a.run_id AS first_run_id, a.started AS started_at,
    coalesce(b.n, a.runs + 1) - a.n AS failed_runs, b.ended AS recovered_at,
    (epoch_us(b.ended) - epoch_us(a.started)) / 1e6 AS outage_secs
FROM (FROM numbered WHERE failed AND NOT follows_failure) a
ASOF LEFT JOIN (FROM numbered WHERE NOT failed) b
    ON a.catalog_name = b.catalog_name AND a.job_name = b.job_name AND a.n < b.n
