SELECT seq, key, value, CASE WHEN value IS NULL THEN 'empty' ELSE 'malformed' END AS reason
FROM request_log
WHERE value IS NULL OR (CASE WHEN json_valid(value) THEN json_type(value) END) IS DISTINCT FROM 'OBJECT'
