WITH split AS (
    SELECT *, if(topic = 'agents', 7, 8) AS width,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
        list_transform(raw, lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
            AS cells,
        CASE WHEN regexp_full_match(cells[-2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(cells[-2], '%Y-%m-%dT%H:%M:%S')::TIMESTAMPTZ END AS event_timestamp
    FROM master_lines
    WHERE topic IN ('agents', 'customers')
)
SELECT *,
    CASE
        WHEN line_no <= 1 THEN 'header'
        WHEN line_text = '' THEN 'blank'
        WHEN len(raw) <> width OR array_to_string(raw, ',') <> line_text THEN 'malformed'
        WHEN cells[1] IS NULL THEN 'no id'
        WHEN event_timestamp IS NULL THEN 'bad time'
        ELSE 'accepted'
    END AS verdict
FROM split
