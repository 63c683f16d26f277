-- Archive commits by each requested author (ASCII case ignored) strictly after the cutoff.
SELECT r.seq AS request_seq, r.login, r.cutoff, a.url, a.sha, a.comments_url, a.author_login,
       a.committer_login, a.author_ts, a.committer_ts
FROM request_cutoffs r
JOIN commit_archive a
  ON translate(a.author_login, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(r.login, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
 AND CAST(a.author_ts AT TIME ZONE 'UTC' AS TIMESTAMP) > r.cutoff
