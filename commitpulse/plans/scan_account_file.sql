-- Request file lines that are one JSON object, with their string fields.
SELECT line_id,
       CASE WHEN json_type(line, '$.login') = 'VARCHAR' THEN json_extract_string(line, '$.login') END AS login,
       CASE WHEN json_type(line, '$.interval') = 'VARCHAR' THEN json_extract_string(line, '$.interval') END AS interval
FROM (SELECT * FROM request_lines
      WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT') ok
