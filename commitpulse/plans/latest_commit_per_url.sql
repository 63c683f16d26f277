-- Current state per URL: latest non-NULL values by seq, largest event time.
SELECT url,
       arg_max(author_login, seq) FILTER (WHERE author_login IS NOT NULL) AS login,
       arg_max(author_date, seq) FILTER (WHERE author_date IS NOT NULL) AS date,
       arg_max(repository_language, seq) FILTER (WHERE repository_language IS NOT NULL) AS language,
       max(event_time) AS event_time,
       strftime(max(event_time), '%Y-%m-%d') AS day
FROM flat_commits
GROUP BY url
