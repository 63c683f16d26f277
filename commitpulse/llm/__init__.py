"""Operators for preparing language-model training text: deduplication, private data and
secrets, scoring, decontamination, quality rules, URL lists, web archives and mixing."""
