SELECT day, count(*) AS commits FROM latest_commit_per_url GROUP BY day
