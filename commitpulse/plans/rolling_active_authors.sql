-- Different authors in the 7 and 28 days up to each day.
WITH active AS (SELECT DISTINCT login, CAST(day AS DATE) AS day FROM latest_commit_per_url WHERE login IS NOT NULL),
held AS (SELECT login, day + CAST(o AS INTEGER) AS day, o FROM active, range(28) AS r(o))
SELECT strftime(day, '%Y-%m-%d') AS day, count(DISTINCT login) FILTER (o < 7) AS authors_7d, count(DISTINCT login) AS authors_28d
FROM held WHERE day <= (SELECT max(day) FROM active) GROUP BY day
