SELECT * FROM exported_author_counts
