-- Counts of each kind of commit log defect.
WITH ok AS (SELECT c.key, c.value, d.author_login, d.language, d.event_time
            FROM commit_log c JOIN decoded_commits d ON c.seq = d.seq)
SELECT 'records' AS "check", count(*) AS count FROM commit_log
UNION ALL SELECT 'no_key', count(*) FROM commit_log WHERE key IS NULL
UNION ALL SELECT 'deleted', count(*) FROM commit_log WHERE key IS NOT NULL AND value IS NULL
UNION ALL SELECT 'malformed', count(*) FROM commit_log
          WHERE key IS NOT NULL AND value IS NOT NULL
            AND (CASE WHEN json_valid(value) THEN json_type(value) END) IS DISTINCT FROM 'OBJECT'
UNION ALL SELECT 'decoded', count(*) FROM ok
UNION ALL SELECT 'url_differs_from_key', count(*) FROM ok
          WHERE (CASE WHEN json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') END)
                IS DISTINCT FROM key
UNION ALL SELECT 'both_spellings', count(*) FROM ok
          WHERE json_exists(value, '$.commiter') AND json_exists(value, '$.committer')
UNION ALL SELECT 'only_committer_spelling', count(*) FROM ok
          WHERE json_exists(value, '$.committer') AND NOT json_exists(value, '$.commiter')
UNION ALL SELECT 'unreadable_author_date', count(*) FROM ok WHERE event_time IS NULL
UNION ALL SELECT 'null_author', count(*) FROM ok WHERE author_login IS NULL
UNION ALL SELECT 'null_language', count(*) FROM ok WHERE language IS NULL
UNION ALL SELECT 'redelivered', count(*) - count(DISTINCT (key, value)) FROM ok
