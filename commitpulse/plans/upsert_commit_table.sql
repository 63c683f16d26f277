-- Latest candidate per key (deletion or timed record); deleted keys vanish.
SELECT url, seq, author_login, author_date, repository_language
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn
      FROM (SELECT key AS url, seq, TRUE AS deleted, NULL AS author_login, NULL AS author_date,
                   NULL AS repository_language
            FROM commit_log WHERE key IS NOT NULL AND value IS NULL
            UNION ALL
            SELECT url, seq, FALSE, author_login, author_date, repository_language
            FROM flat_commits) c) r
WHERE rn = 1 AND NOT deleted
