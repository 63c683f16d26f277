-- Per URL with more than one decoded record: deliveries and distinct texts.
SELECT c.key AS url, count(*) AS deliveries, count(DISTINCT c.value) AS versions,
       min(c.seq) AS first_seq, max(c.seq) AS last_seq
FROM commit_log c JOIN decoded_commits d ON c.seq = d.seq
GROUP BY c.key
HAVING count(*) > 1
