SELECT * FROM decoded_commits
