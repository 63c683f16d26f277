SELECT DISTINCT committer_login FROM decoded_commits
