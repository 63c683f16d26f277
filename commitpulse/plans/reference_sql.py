"""Reference SQL for the batch jobs, as an independent statement of what each
returns. The ``.sql`` files beside this module are written for DuckDB over the
same tables registered as views under their names; tests run them and compare
with the Spark jobs.

Queries over the commit log share five views (decoded commits, flat commits,
first and latest per URL, the changelog), prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

from commitpulse.functions.intervals import (DEFAULT_AS_OF, DIGITS_FROM, DIGITS_TO,
                                             max_lookback_hours)

_HERE = Path(__file__).resolve().parent
SHARED_VIEWS = ["decoded_commits", "flat_commits", "first_commit_per_url",
                "latest_commit_per_url", "commit_changelog", "upsert_commit_table",
                "top_committers", "committer_metric_rows", "metric_report_lines",
                "top_committers_report", "author_metric_tables", "exported_author_counts",
                "decoded_requests", "request_cutoffs", "commits_since_cutoff",
                "commits_with_repository", "publish_commits"]
# Views that only serve other statements.
HELPERS = {"decoded_commits", "decoded_requests", "committer_metric_rows",
           "author_metric_tables", "exported_author_counts"}
# Values filled into the request SQL: the default as_of, the largest lookback
# whose cutoff is not before year 1, and the decimal-digit mapping.
PARAMETERS = {
    "AS_OF": DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S"),
    "MAX_HOURS": str(max_lookback_hours(DEFAULT_AS_OF)),
    "DIGITS_FROM": DIGITS_FROM,
    "DIGITS_TO": DIGITS_TO,
}


def _body(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
    for key, value in PARAMETERS.items():
        body = body.replace("{{" + key + "}}", value)
    return body


def available() -> list[str]:
    """Names of the jobs with reference SQL (excluding the shared views' helpers)."""
    names = sorted(p.stem for p in _HERE.glob("*.sql"))
    return [n for n in names if n not in HELPERS]


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for job ``name``."""
    ctes = [f"{v} AS (\n{_body(v)}\n)" for v in SHARED_VIEWS]
    body = f"SELECT * FROM {name}" if name in SHARED_VIEWS else _body(name)
    if body.upper().startswith("WITH "):
        # The job's own views continue the shared list.
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
