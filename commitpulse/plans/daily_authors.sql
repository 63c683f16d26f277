SELECT day, count(DISTINCT login) AS authors FROM commit_changelog GROUP BY day
