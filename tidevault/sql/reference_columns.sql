SELECT *, entity || '_events' AS table_name, target || '_id' AS column_name
FROM (VALUES ('booking', 'policy'), ('claim', 'policy'), ('risk', 'policy'),
    ('policy', 'customer'), ('policy', 'agent')) AS listed(entity, target)
