-- Each author's commits, repositories, days, longest run of days and most used language.
WITH own AS (SELECT *, array_to_string(string_split(url, '/')[5:6], '/') AS repo FROM latest_commit_per_url WHERE login IS NOT NULL),
active AS (SELECT login, day, CAST(day AS DATE) - CAST(row_number() OVER (PARTITION BY login ORDER BY day) AS INTEGER) AS island
           FROM (SELECT DISTINCT login, day FROM own)),
streaks AS (SELECT login, max(n) AS longest_streak FROM (SELECT login, island, count(*) AS n FROM active GROUP BY ALL) GROUP BY login),
languages AS (SELECT login, language FROM own WHERE language IS NOT NULL GROUP BY login, language
              QUALIFY row_number() OVER (PARTITION BY login ORDER BY count(*) DESC, language) = 1)
SELECT o.login, count(*) AS commits, count(DISTINCT repo) AS repositories, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS active_days, any_value(s.longest_streak) AS longest_streak, any_value(l.language) AS main_language
FROM own o JOIN streaks s ON s.login = o.login LEFT JOIN languages l ON l.login = o.login GROUP BY o.login
