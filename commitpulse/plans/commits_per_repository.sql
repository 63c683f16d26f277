-- First-seen commits per repository; language and stars of the newest of them.
SELECT repo_full_name, arg_max(language, seq) FILTER (WHERE newest = 1) AS language,
       arg_max(stargazers_count, seq) FILTER (WHERE newest = 1) AS stargazers_count, count(*) AS commits
FROM (SELECT *, row_number() OVER (PARTITION BY repo_full_name ORDER BY seq DESC) AS newest
      FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn FROM decoded_commits) r
      WHERE rn = 1) f
GROUP BY repo_full_name
