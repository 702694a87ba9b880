SELECT *, false AS is_message FROM all_events
UNION ALL BY NAME
SELECT *, true AS is_message FROM message_events
