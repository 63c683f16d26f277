SELECT seq, url, committer_login FROM decoded_commits
