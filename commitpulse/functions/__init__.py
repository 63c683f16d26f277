"""Column expressions shared by the operators. All run inside the JVM."""

from commitpulse.functions.json import JsonDoc, with_parsed_json
from commitpulse.functions.intervals import request_cutoff, DEFAULT_AS_OF
from commitpulse.functions.text import (
    json_quote_or_null, repo_full_name_from_comments_url, utc_day, utc_iso_seconds,
    author_date_to_timestamp,
)

__all__ = [
    "JsonDoc", "with_parsed_json", "request_cutoff", "DEFAULT_AS_OF", "json_quote_or_null",
    "repo_full_name_from_comments_url", "utc_day", "utc_iso_seconds", "author_date_to_timestamp",
]
