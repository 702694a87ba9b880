-- doc is null unless the value is one JSON object.
SELECT *, decode(msg_value) AS raw_json,
    CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{') THEN raw_json END AS doc,
    json_extract_string(doc, '/' || fields[1]) AS id
FROM broker_messages JOIN topic_fields USING (topic)
