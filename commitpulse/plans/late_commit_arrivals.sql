-- Per UTC log day: first-seen commits, those dated before that day, oldest day.
SELECT log_day, count(*) AS commits, count(*) FILTER (WHERE event_day < log_day) AS late_commits,
       min(event_day) AS oldest_event_day
FROM (SELECT strftime(CAST(log_time AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%d') AS log_day,
             strftime(event_time, '%Y-%m-%d') AS event_day
      FROM first_commit_per_url WHERE event_time IS NOT NULL) t
GROUP BY log_day
