SELECT line_id, file_name, line_no, line FROM request_lines
WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) IS DISTINCT FROM 'OBJECT'
