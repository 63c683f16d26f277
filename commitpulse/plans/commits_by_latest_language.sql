SELECT language, count(*) AS commits FROM latest_commit_per_url WHERE language IS NOT NULL GROUP BY language
