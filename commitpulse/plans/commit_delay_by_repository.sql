-- Exact median and 90th percentile of committer date minus author date, in seconds.
SELECT repo_full_name, max(n) AS commits, min(delay) FILTER (WHERE 100 * place >= 50 * n) AS median_seconds,
       min(delay) FILTER (WHERE 100 * place >= 90 * n) AS p90_seconds
FROM (SELECT repo_full_name, delay, row_number() OVER (PARTITION BY repo_full_name ORDER BY delay) AS place,
             count(*) OVER (PARTITION BY repo_full_name) AS n
      FROM (SELECT repo_full_name, CAST(epoch(committed) - epoch(event_time) AS BIGINT) AS delay
            FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn,
                         CASE WHEN regexp_full_match(committer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
                              THEN try_strptime(CASE WHEN committer_date LIKE '%Z' THEN replace(committer_date, 'Z', '+00:00')
                                                     WHEN regexp_matches(committer_date, '[+-][0-9]{2}:[0-9]{2}$') THEN committer_date
                                                     ELSE committer_date || '+00:00' END, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
                         END AS committed
                  FROM decoded_commits) r
            WHERE rn = 1 AND committed IS NOT NULL AND event_time IS NOT NULL) d) p
GROUP BY repo_full_name
