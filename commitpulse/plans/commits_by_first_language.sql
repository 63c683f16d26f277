SELECT language, count(*) AS commits FROM first_commit_per_url GROUP BY language
