-- Records whose value differs from the same key's record before; all records without a key.
SELECT seq, log_partition, key, value, log_time
FROM (SELECT *, lag(value) OVER k AS before, row_number() OVER k AS place FROM commit_log WINDOW k AS (PARTITION BY key ORDER BY seq)) l
WHERE key IS NULL OR place = 1 OR value IS DISTINCT FROM before
