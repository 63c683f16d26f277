-- With no position given, the metrics over the whole log.
SELECT * FROM committer_metric_rows
