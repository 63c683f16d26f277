SELECT repo_full_name, count(DISTINCT url) AS commits
FROM (SELECT url, array_to_string(string_split(comments_url, '/')[5:6], '/') AS repo_full_name
      FROM commit_archive) a
WHERE NOT EXISTS (SELECT 1 FROM repositories r WHERE r.full_name = a.repo_full_name)
GROUP BY repo_full_name
