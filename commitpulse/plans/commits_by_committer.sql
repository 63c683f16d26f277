SELECT committer_login AS login, count(*) AS commits FROM first_commit_per_url GROUP BY committer_login
