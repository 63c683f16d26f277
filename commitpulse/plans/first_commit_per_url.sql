-- The first-arrived (smallest seq) decoded record of each URL.
SELECT seq, log_time, url, committer_login, author_login, author_date, language, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn FROM decoded_commits) r
WHERE rn = 1
