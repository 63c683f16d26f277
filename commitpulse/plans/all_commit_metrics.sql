-- Every committer and author metric as (metric, key1, key2, value).
SELECT metric, key AS key1, CAST(NULL AS VARCHAR) AS key2, value FROM committer_metric_rows
UNION ALL SELECT 'daily_commits', day, NULL, count(*) FROM latest_commit_per_url GROUP BY day
UNION ALL SELECT 'daily_authors', day, NULL, count(DISTINCT login) FROM commit_changelog GROUP BY day
UNION ALL SELECT 'commits_by_author', login, NULL, count(*) FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY login
UNION ALL SELECT 'commits_by_day_author', day, login, count(*) FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY day, login
UNION ALL SELECT 'commits_by_latest_language', language, NULL, count(*) FROM latest_commit_per_url WHERE language IS NOT NULL GROUP BY language
UNION ALL SELECT 'top_committers', login, CAST(rank AS VARCHAR), commits FROM top_committers
