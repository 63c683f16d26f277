SELECT c.*, array_to_string(string_split(c.comments_url, '/')[5:6], '/') AS repo_full_name,
       p.language, p.stargazers_count, p.forks_count
FROM commits_since_cutoff c
LEFT JOIN repositories p ON p.full_name = array_to_string(string_split(c.comments_url, '/')[5:6], '/')
