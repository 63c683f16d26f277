-- Timed commit records flattened for the author metrics.
SELECT seq, author_login, url, sha, author_date, language AS repository_language,
       stargazers_count AS repository_stargazers_count, event_time
FROM decoded_commits
WHERE event_time IS NOT NULL
