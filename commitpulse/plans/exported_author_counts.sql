-- Every author any version named, with its current count (0 when none).
SELECT a.login, coalesce(c.commits, 0) AS commits
FROM (SELECT DISTINCT login FROM commit_changelog WHERE login IS NOT NULL) a
LEFT JOIN (SELECT login, count(*) AS commits FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY login) c
  ON a.login = c.login
