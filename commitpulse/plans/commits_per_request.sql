SELECT r.seq AS request_seq, r.login, r.interval, r.cutoff, count(c.url) AS commits
FROM request_cutoffs r LEFT JOIN commits_since_cutoff c ON c.request_seq = r.seq
GROUP BY r.seq, r.login, r.interval, r.cutoff
