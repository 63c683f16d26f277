SELECT CAST(rn AS INTEGER) AS rank, login, commits
FROM (SELECT login, commits, row_number() OVER (ORDER BY commits DESC, login ASC NULLS LAST) AS rn
      FROM (SELECT committer_login AS login, count(*) AS commits
            FROM (SELECT DISTINCT url, committer_login FROM commits_since_cutoff) d
            GROUP BY committer_login) c) r
WHERE rn <= 5
