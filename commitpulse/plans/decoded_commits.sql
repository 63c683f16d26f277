-- Typed commit rows: records with a key whose value is one JSON object.
-- Texts must be JSON strings and counts JSON integers within INT range;
-- event_time is the author date read in UTC when it has the exact form.
SELECT seq, log_partition, log_time, key AS url,
       CASE WHEN json_type(value, '$.sha') = 'VARCHAR' THEN json_extract_string(value, '$.sha') END AS sha,
       CASE WHEN json_type(value, '$.commiter') = 'OBJECT'
            THEN CASE WHEN json_type(value, '$.commiter.login') = 'VARCHAR' THEN json_extract_string(value, '$.commiter.login') END
            ELSE CASE WHEN json_type(value, '$.committer.login') = 'VARCHAR' THEN json_extract_string(value, '$.committer.login') END
       END AS committer_login,
       CASE WHEN json_type(value, '$.author.login') = 'VARCHAR' THEN json_extract_string(value, '$.author.login') END AS author_login,
       CASE WHEN json_type(value, '$.committer_date') = 'VARCHAR' THEN json_extract_string(value, '$.committer_date') END AS committer_date,
       author_date,
       CASE WHEN json_type(value, '$.repository.full_name') = 'VARCHAR' THEN json_extract_string(value, '$.repository.full_name') END AS repo_full_name,
       CASE WHEN json_type(value, '$.repository.language') = 'VARCHAR' THEN json_extract_string(value, '$.repository.language') END AS language,
       CASE WHEN json_type(value, '$.repository.stargazers_count') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(value, '$.repository.stargazers_count') AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(value, '$.repository.stargazers_count') AS INTEGER) END AS stargazers_count,
       CASE WHEN json_type(value, '$.repository.forks_count') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(value, '$.repository.forks_count') AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(value, '$.repository.forks_count') AS INTEGER) END AS forks_count,
       CASE WHEN regexp_full_match(author_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN try_strptime(CASE WHEN author_date LIKE '%Z' THEN replace(author_date, 'Z', '+00:00')
                                   WHEN regexp_matches(author_date, '[+-][0-9]{2}:[0-9]{2}$') THEN author_date
                                   ELSE author_date || '+00:00' END,
                              '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
       END AS event_time
FROM (SELECT *,
             CASE WHEN json_type(value, '$.author_date') = 'VARCHAR' THEN json_extract_string(value, '$.author_date') END AS author_date
      FROM (SELECT * FROM commit_log
            WHERE key IS NOT NULL AND value IS NOT NULL
              AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT') ok) d
