-- First-seen and current commits per language side by side.
SELECT coalesce(f.language, l.language) AS language,
       coalesce(f.commits, 0) AS first_commits, coalesce(l.commits, 0) AS latest_commits
FROM (SELECT language, count(*) AS commits FROM first_commit_per_url GROUP BY language) f
FULL OUTER JOIN (SELECT language, count(*) AS commits FROM latest_commit_per_url
                 WHERE language IS NOT NULL GROUP BY language) l
  ON f.language IS NOT DISTINCT FROM l.language
