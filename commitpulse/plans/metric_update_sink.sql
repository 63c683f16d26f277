-- Latest update per output log and key: the report lines and the top-five line.
SELECT * FROM metric_report_lines
UNION ALL SELECT 'out-top5-committers', key, value FROM top_committers_report
