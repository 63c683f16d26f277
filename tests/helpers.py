"""Comparison helpers and small hand-built logs for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb

TABLES = ["request_lines", "request_log", "repositories", "commit_archive", "commit_log"]


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


# A 12-record commit log in three batches where first wins, latest wins,
# upsert and changelog disagree: seq, batch, url, committer, author, author
# date, language (empty = NULL). Made up for the tests.
GOLDEN = """\
0,0,u1,ann,ann,2024-01-01T09:00:00,Python
1,0,u2,bot,bob,2024-01-01T23:59:59,Go
2,0,u3,ann,ann,2024-01-02T00:00:00,
3,0,u1,ann,ann,2024-01-01T09:00:00,Python
4,0,u4,cy,cy,2024-01-02T12:00:00,Rust
5,1,u2,bot,bob,2024-01-01T23:59:59,
6,1,u4,zed,dee,2024-01-02T12:00:00,Go
7,1,u5,bot,ann,2024-01-03T08:00:00,Python
8,1,u6,eve,eve,2024-01-03T09:00:00,Go
9,2,u7,fay,eve,2024-01-03T10:00:00,Java
10,2,u8,gus,bob,2023-12-25T10:00:00,Python
11,2,u6,eve,eve,2024-01-01T09:00:00,Go"""

LOG_SCHEMA = "seq long, log_partition int, key string, value string, log_time timestamp"


def commit_message(committer, author, url, date, language, sha="s", spelling="commiter") -> str:
    return json.dumps({
        spelling: {"login": committer}, "author": {"login": author}, "url": url, "sha": sha,
        "committer_date": date, "author_date": date,
        "repository": {"full_name": "o/r", "language": language or None,
                       "stargazers_count": 1, "forks_count": 2},
    })


def golden_rows() -> list[tuple]:
    """(seq, batch, log record tuple) for every golden record."""
    out = []
    base = dt.datetime(2024, 1, 5)
    for line in GOLDEN.splitlines():
        seq, batch, url, committer, author, date, language = line.split(",")
        msg = commit_message(committer, author, url, date, language, sha="s" + seq)
        out.append((int(seq), int(batch),
                    (int(seq), 0, url, msg, base + dt.timedelta(minutes=int(seq)))))
    return out


def golden_log(spark):
    return spark.createDataFrame([r for _, _, r in golden_rows()], LOG_SCHEMA)
