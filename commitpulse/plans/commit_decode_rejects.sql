-- Records that do not decode, with the reason.
SELECT seq, key, value,
       CASE WHEN key IS NULL THEN 'no key' WHEN value IS NULL THEN 'deleted' ELSE 'malformed' END AS reason
FROM commit_log
WHERE key IS NULL OR value IS NULL
   OR (CASE WHEN json_valid(value) THEN json_type(value) END) IS DISTINCT FROM 'OBJECT'
