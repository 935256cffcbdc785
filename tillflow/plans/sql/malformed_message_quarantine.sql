-- Messages that are not UTF-8, or not exactly one JSON object.
SELECT topic, "partition", "offset",
       CASE WHEN try(decode(value)) IS NULL THEN 'invalid_utf8' ELSE 'not_json_object' END AS reason, value AS raw
FROM topic_log
WHERE try(decode(value)) IS NULL OR NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT'
