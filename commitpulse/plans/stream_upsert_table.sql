SELECT * FROM upsert_commit_table
