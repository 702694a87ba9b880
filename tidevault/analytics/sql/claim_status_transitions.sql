WITH stays AS (
    SELECT claim_id, event_timestamp, upper(trim(claim_status, ' ')) AS code
    FROM claim_versions
    WHERE code <> ''
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY claim_id ORDER BY event_timestamp)
), moves AS (
    SELECT claim_id, code AS from_status, lead(code) OVER timeline AS to_status,
        (epoch_us(lead(event_timestamp) OVER timeline) - epoch_us(event_timestamp)) / 86400e6
            AS length
    FROM stays
    WINDOW timeline AS (PARTITION BY claim_id ORDER BY event_timestamp)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claim_count,
    avg(length) AS mean_days, median(length) AS median_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
