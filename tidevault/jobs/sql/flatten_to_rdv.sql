SELECT table_name, records_in, records_rejected, records_inserted, 0::BIGINT AS records_updated,
    records_in - records_inserted AS records_skipped
FROM (
    SELECT table_name,
        (SELECT count(*) FROM all_events WHERE entity = t.entity) AS records_in,
        (SELECT count(*) FROM all_events WHERE entity = t.entity AND id IS NULL)
            AS records_rejected,
        (SELECT count(*) FROM vault_keys WHERE table_name = t.table_name) AS records_inserted
    FROM vault_tables t
)
