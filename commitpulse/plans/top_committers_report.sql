-- The top five as one line: "login" (n) entries in rank order.
SELECT 'top5-committers' AS key,
       'top5_committers: ' || string_agg(CASE WHEN login IS NULL THEN 'null' ELSE to_json(login)::VARCHAR END
                                         || ' (' || commits || ')', ', ' ORDER BY rank) AS value
FROM top_committers
HAVING count(*) > 0
