SELECT md5(cells[1]) AS customer_hash_key, cells[1] AS customer_id, cells[2] AS name,
    cells[3] AS email, cells[4] AS phone, cells[5] AS address, cells[8] AS event_type,
    cells[6] AS event_id, event_timestamp AS load_date,
    md5(concat_ws('||', name, email, phone, address, event_type, event_id)) AS hash_diff,
    'MASTER_FILE' AS record_source
FROM extract_lines
WHERE topic = 'customers' AND verdict = 'accepted'
QUALIFY 1 = row_number() OVER (
    PARTITION BY cells[1], event_timestamp ORDER BY landed_at DESC, file_name DESC, line_no DESC)
