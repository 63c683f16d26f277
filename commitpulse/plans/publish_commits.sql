-- Enriched commits as keyed JSON messages with every field, NULLs as null.
SELECT request_seq, url AS key,
       json_object('commiter', json_object('login', committer_login),
                   'author', json_object('login', author_login),
                   'url', url, 'sha', sha,
                   'committer_date', strftime(CAST(committer_ts AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S'),
                   'author_date', strftime(CAST(author_ts AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S'),
                   'repository', json_object('full_name', repo_full_name, 'language', language,
                                             'stargazers_count', stargazers_count,
                                             'forks_count', forks_count))::VARCHAR AS value
FROM commits_with_repository
