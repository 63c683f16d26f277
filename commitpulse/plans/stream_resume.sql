-- After stops and restarts: the committer metrics plus commits per author and per day.
SELECT * FROM committer_metric_rows
UNION ALL SELECT 'commits_by_author', login, count(*) FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY login
UNION ALL SELECT 'daily_commits', day, count(*) FROM latest_commit_per_url GROUP BY day
