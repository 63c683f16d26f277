SELECT * FROM first_commit_per_url
