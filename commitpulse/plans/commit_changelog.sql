-- Every version of the current-state table, one per timed record.
SELECT seq, url,
       last_value(author_login IGNORE NULLS) OVER w AS login,
       last_value(author_date IGNORE NULLS) OVER w AS date,
       last_value(repository_language IGNORE NULLS) OVER w AS language,
       max(event_time) OVER w AS event_time,
       strftime(max(event_time) OVER w, '%Y-%m-%d') AS day
FROM flat_commits
WINDOW w AS (PARTITION BY url ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
