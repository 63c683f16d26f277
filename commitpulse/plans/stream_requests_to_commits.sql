SELECT * FROM publish_commits
