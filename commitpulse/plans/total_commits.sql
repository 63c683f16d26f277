SELECT count(DISTINCT url) AS total_commits FROM decoded_commits
