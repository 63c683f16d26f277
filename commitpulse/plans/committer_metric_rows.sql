-- Committer metrics as (metric, key, value); NULL groups keep key NULL.
SELECT 'total_commits' AS metric, CAST(NULL AS VARCHAR) AS key, count(DISTINCT url) AS value FROM decoded_commits
UNION ALL SELECT 'total_committers', NULL, count(*) FROM (SELECT DISTINCT committer_login FROM decoded_commits) d
UNION ALL SELECT 'commits_by_committer', committer_login, count(*) FROM first_commit_per_url GROUP BY committer_login
UNION ALL SELECT 'commits_by_first_language', language, count(*) FROM first_commit_per_url GROUP BY language
