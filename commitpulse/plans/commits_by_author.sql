SELECT login, count(*) AS commits FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY login
