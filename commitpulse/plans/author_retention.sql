-- Authors by the month of their first commit, and how many of them commit in each month.
WITH active AS (SELECT DISTINCT login, strftime(event_time, '%Y-%m') AS month FROM latest_commit_per_url WHERE login IS NOT NULL),
cohorts AS (SELECT login, min(month) AS cohort FROM active GROUP BY login)
SELECT c.cohort, a.month, (SELECT count(*) FROM cohorts x WHERE x.cohort = c.cohort) AS cohort_authors, count(*) AS active_authors
FROM cohorts c JOIN active a USING (login) GROUP BY c.cohort, a.month
