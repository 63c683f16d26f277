SELECT f.url, f.author_login AS first_author, l.login AS latest_author,
       f.language AS first_language, l.language AS latest_language
FROM first_commit_per_url f JOIN latest_commit_per_url l ON f.url = l.url
WHERE f.author_login IS DISTINCT FROM l.login OR f.language IS DISTINCT FROM l.language
