-- Valid requests as keyed records: key = login, value = {"login", "interval"}.
SELECT line_id, login AS key, json_object('login', login, 'interval', interval)::VARCHAR AS value
FROM (SELECT line_id,
             CASE WHEN json_type(line, '$.login') = 'VARCHAR' THEN json_extract_string(line, '$.login') END AS login,
             CASE WHEN json_type(line, '$.interval') = 'VARCHAR' THEN json_extract_string(line, '$.interval') END AS interval
      FROM (SELECT * FROM request_lines
            WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT') ok) s
WHERE length(login) > 0 AND length(interval) > 0
