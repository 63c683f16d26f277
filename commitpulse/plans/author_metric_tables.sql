-- The five author tables in one frame; unused grouping columns are NULL.
SELECT 'daily_commits' AS table_name, day, CAST(NULL AS VARCHAR) AS login, CAST(NULL AS VARCHAR) AS language, count(*) AS value
FROM latest_commit_per_url GROUP BY day
UNION ALL SELECT 'commiters', day, NULL, NULL, count(DISTINCT login) FROM commit_changelog GROUP BY day
UNION ALL SELECT 'commits_by_login', NULL, login, NULL, count(*) FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY login
UNION ALL SELECT 'commiters_by_day_login', day, login, NULL, count(*) FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY day, login
UNION ALL SELECT 'languages', NULL, NULL, language, count(*) FROM latest_commit_per_url WHERE language IS NOT NULL GROUP BY language
