SELECT seq, url, strftime(event_time, '%Y-%m-%d') AS day FROM flat_commits
