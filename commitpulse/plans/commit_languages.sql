SELECT seq, url, language FROM decoded_commits
