-- Requests, messages and repeated messages per login, by pairing each request with each commit.
WITH r AS (SELECT *, translate(login, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS who FROM request_cutoffs),
found AS (SELECT request_seq, count(*) AS n FROM commits_since_cutoff GROUP BY request_seq)
SELECT who AS login, CASE WHEN count(*) > 1 THEN count(*) ELSE 0 END AS overlapping_requests,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(n), 0) - coalesce(arg_min(coalesce(n, 0), cutoff), 0) AS BIGINT) AS repeated_messages
FROM r LEFT JOIN found ON request_seq = seq GROUP BY who
