-- Repositories linked by shared commits, with all that can be reached over such links.
WITH held AS (SELECT DISTINCT array_to_string(string_split(comments_url, '/')[5:6], '/') AS repo, sha FROM commit_archive),
links AS (SELECT DISTINCT a.repo, b.repo AS other FROM held a JOIN held b ON a.sha = b.sha),
reached(repo, other) AS (SELECT repo, other FROM links UNION SELECT r.repo, l.other FROM reached r JOIN links l ON l.repo = r.other),
families AS (SELECT repo, min(other) AS family, count(*) AS n FROM reached GROUP BY repo),
sizes AS (SELECT family, count(DISTINCT sha) AS n FROM held JOIN families USING (repo) GROUP BY family)
SELECT f.repo AS repo_full_name, f.family, f.n AS family_repositories, (SELECT count(*) FROM held h WHERE h.repo = f.repo) AS commits,
       s.n AS family_commits
FROM families f JOIN sizes s ON s.family = f.family
