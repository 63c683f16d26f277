-- The fewest authors who together made half of each repository's commits.
WITH authors AS (SELECT array_to_string(string_split(url, '/')[5:6], '/') AS repo_full_name, login, count(*) AS n
                 FROM latest_commit_per_url WHERE login IS NOT NULL GROUP BY ALL),
ranked AS (SELECT repo_full_name, n, row_number() OVER w AS place, sum(n) OVER (w ROWS UNBOUNDED PRECEDING) AS upto,
                  sum(n) OVER (PARTITION BY repo_full_name) AS commits
           FROM authors WINDOW w AS (PARTITION BY repo_full_name ORDER BY n DESC, login))
SELECT repo_full_name, CAST(max(commits) AS BIGINT) AS commits, count(*) AS authors, min(place) FILTER (2 * upto >= commits) AS core_authors
FROM ranked GROUP BY repo_full_name
