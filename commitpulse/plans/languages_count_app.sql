SELECT key, value FROM metric_report_lines WHERE topic = 'out-languages-count'
