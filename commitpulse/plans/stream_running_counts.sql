-- Once the stream has consumed the whole log: the committer metrics.
SELECT * FROM committer_metric_rows
