-- Per request file: rejected, incomplete, bad interval and accepted lines.
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'incomplete') AS incomplete,
       count(*) FILTER (WHERE outcome = 'bad_interval') AS bad_interval,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted
FROM (SELECT l.file_name,
             CASE WHEN s.line_id IS NULL THEN 'rejected'
                  WHEN NOT (length(s.login) > 0 AND length(s.interval) > 0) OR s.login IS NULL
                       OR s.interval IS NULL THEN 'incomplete'
                  WHEN NOT coalesce(regexp_full_match(translate(s.interval, '{{DIGITS_FROM}}', '{{DIGITS_TO}}'), '[0-9]+[hdw]\n?')
                                    AND (CASE WHEN ltrim(regexp_extract(translate(s.interval, '{{DIGITS_FROM}}', '{{DIGITS_TO}}'), '^([0-9]+)', 1), '0') = '' THEN 0
                                              WHEN length(ltrim(regexp_extract(translate(s.interval, '{{DIGITS_FROM}}', '{{DIGITS_TO}}'), '^([0-9]+)', 1), '0')) > 30 THEN NULL
                                              ELSE CAST(ltrim(regexp_extract(translate(s.interval, '{{DIGITS_FROM}}', '{{DIGITS_TO}}'), '^([0-9]+)', 1), '0') AS HUGEINT) END)
                                        * (CASE regexp_extract(translate(s.interval, '{{DIGITS_FROM}}', '{{DIGITS_TO}}'), '^[0-9]+([hdw])', 1)
                                           WHEN 'h' THEN 1 WHEN 'd' THEN 24 ELSE 168 END) <= {{MAX_HOURS}}, FALSE)
                       THEN 'bad_interval'
                  ELSE 'accepted' END AS outcome
      FROM request_lines l
      LEFT JOIN (SELECT line_id,
                        CASE WHEN json_type(line, '$.login') = 'VARCHAR' THEN json_extract_string(line, '$.login') END AS login,
                        CASE WHEN json_type(line, '$.interval') = 'VARCHAR' THEN json_extract_string(line, '$.interval') END AS interval
                 FROM request_lines
                 WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT') s
        ON s.line_id = l.line_id) o
GROUP BY file_name
