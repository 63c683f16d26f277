SELECT * FROM latest_commit_per_url
