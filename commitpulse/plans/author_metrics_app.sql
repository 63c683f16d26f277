SELECT * FROM author_metric_tables
