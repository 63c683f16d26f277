SELECT seq, url, author_date, event_time FROM decoded_commits WHERE event_time IS NOT NULL
