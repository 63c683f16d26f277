-- Report lines of the three counting jobs, with their output log.
SELECT 'out-total-commits' AS topic, 'total-commits' AS key, 'total_commits: ' || value AS value
FROM committer_metric_rows WHERE metric = 'total_commits'
UNION ALL
SELECT 'out-committers-count', 'committers', 'total_committers: ' || value
FROM committer_metric_rows WHERE metric = 'total_committers'
UNION ALL
SELECT 'out-languages-count', CASE WHEN key IS NULL THEN 'null' ELSE to_json(key)::VARCHAR END,
       CASE WHEN key IS NULL THEN 'null' ELSE to_json(key)::VARCHAR END || ': ' || value
FROM committer_metric_rows WHERE metric = 'commits_by_first_language'
