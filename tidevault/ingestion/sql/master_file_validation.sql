SELECT file_name, topic,
    count(*) FILTER (verdict <> 'header') AS data_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict = 'malformed') AS malformed_lines,
    count(*) FILTER (verdict = 'no id') AS no_id_lines,
    count(*) FILTER (verdict = 'bad time') AS bad_time_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines,
    count(DISTINCT cells[1]) FILTER (verdict = 'accepted') AS distinct_ids
FROM extract_lines
GROUP BY ALL
