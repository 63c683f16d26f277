SELECT * FROM top_committers
