SELECT count(*) AS total_committers FROM (SELECT DISTINCT committer_login FROM decoded_commits) d
