SELECT entity, kafka_partition, kafka_timestamp::DATE AS arrival_date, count(*) AS row_count,
    count(*) - count(id) AS null_ids, null_ids = 0 AS published,
    if(published, row_count, 0) AS rows_published, if(published, 0, row_count) AS rows_held
FROM all_events
GROUP BY entity, kafka_partition, arrival_date
