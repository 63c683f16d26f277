-- Valid requests with cutoff = as_of - interval; decimal digits of any script
-- are first mapped to ASCII ({{DIGITS_FROM}} -> {{DIGITS_TO}}).
SELECT seq, login, interval, TIMESTAMP '{{AS_OF}}' - to_hours(CAST(n * mult AS BIGINT)) AS cutoff
FROM (SELECT seq, login, interval, mult,
             CASE WHEN ltrim(digits, '0') = '' THEN 0
                  WHEN length(ltrim(digits, '0')) > 30 THEN NULL
                  ELSE CAST(ltrim(digits, '0') AS HUGEINT) END AS n
      FROM (SELECT seq, login, interval,
                   regexp_extract(a, '^([0-9]+)[hdw]', 1) AS digits,
                   CASE regexp_extract(a, '^[0-9]+([hdw])', 1) WHEN 'h' THEN 1 WHEN 'd' THEN 24 ELSE 168 END AS mult
            FROM (SELECT seq, login, interval,
                         translate(interval, '{{DIGITS_FROM}}', '{{DIGITS_TO}}') AS a
                  FROM decoded_requests
                  WHERE length(login) > 0 AND interval IS NOT NULL) t
            WHERE regexp_full_match(a, '[0-9]+[hdw]\n?')) p) q
WHERE n IS NOT NULL AND n * mult <= {{MAX_HOURS}}
