-- Every non-null value of the event tables, as text.
SELECT entity || '_events' AS table_name, column_name, text
FROM (SELECT COLUMNS(* EXCLUDE (id, link_table, link_text))::VARCHAR FROM all_events)
UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (entity))))
