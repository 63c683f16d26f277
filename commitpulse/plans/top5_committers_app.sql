SELECT key, value FROM top_committers_report
