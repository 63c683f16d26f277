SELECT seq, key,
       CASE WHEN json_type(value, '$.login') = 'VARCHAR' THEN json_extract_string(value, '$.login') END AS login,
       CASE WHEN json_type(value, '$.interval') = 'VARCHAR' THEN json_extract_string(value, '$.interval') END AS interval,
       log_time
FROM (SELECT * FROM request_log
      WHERE value IS NOT NULL AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT') ok
