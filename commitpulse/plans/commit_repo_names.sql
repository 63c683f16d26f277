SELECT url, comments_url, array_to_string(string_split(comments_url, '/')[5:6], '/') AS repo_full_name
FROM commit_archive
