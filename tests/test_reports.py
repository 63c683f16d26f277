"""Compacted logs and the reports on requests and repositories, on made-up rows and busy keys."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from commitpulse.operators import dedup
from commitpulse.operators.activity import commit_delay_by_repository
from commitpulse.operators.commits import decode_commits
from commitpulse.operators.ingest import commits_since_cutoff, request_overlap_report
from commitpulse.operators.summary import all_metrics
from commitpulse.plans import commit_metrics, commit_tables, requests
from commitpulse.sources.tables import COMMIT_LOG, read_table
from tests.helpers import LOG_SCHEMA, rows_of_spark

START = dt.datetime(2024, 1, 1)


def test_compacted_log_gives_the_same_metrics_and_stays_as_it_is(spark, data_root):
    log = read_table(spark, f"{data_root}/odd", COMMIT_LOG)
    compacted = dedup.without_repeats(log).cache()
    assert compacted.count() < log.count()
    assert rows_of_spark(dedup.without_repeats(compacted)) == rows_of_spark(compacted)
    assert rows_of_spark(all_metrics(decode_commits(compacted))) == rows_of_spark(all_metrics(decode_commits(log)))


def test_repeats_of_a_busy_key_across_chunks(spark):
    draw = random.Random(6)
    values = [draw.choice([None, "a", "b"]) for _ in range(500)]
    rows = [(i * 3, 0, draw.choice(["hot", "hot", None]), v, START) for i, v in enumerate(values)]
    last, expected = {}, []
    for row in rows:
        if row[2] is None or last.get(row[2], "none yet") != row[3]:
            expected.append(row[0])
        last[row[2]] = row[3]
    for chunk in (1, 7, 100, 1 << 20):
        found = dedup.without_repeats(spark.createDataFrame(rows, LOG_SCHEMA), chunk)
        assert sorted(r.seq for r in found.collect()) == expected


def test_request_overlaps_equal_the_paired_rows(spark):
    """Equal times, one request at a login's earliest cutoff twice, and requests that find nothing."""
    draw = random.Random(7)
    day = lambda: START + dt.timedelta(hours=12 * draw.randint(0, 20))
    cutoffs = [(i, draw.choice(["Ann", "ann", "bob", "Émile", "none"]), day()) for i in range(60)]
    commits = [(f"u{i % 70}", "s", "c", draw.choice(["ANN", "bob", "émile", "Émile", None]), "x", day(), START) for i in range(90)]
    requests = spark.createDataFrame(cutoffs, "seq long, login string, cutoff timestamp")
    archive = spark.createDataFrame(commits, "url string, sha string, comments_url string, author_login string, "
                                             "committer_login string, author_ts timestamp, committer_ts timestamp")
    found = {}
    for r in commits_since_cutoff(requests, archive).collect():
        found[r.request_seq] = found.get(r.request_seq, 0) + 1
    lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    expected = []
    for login in {lower(c[1]) for c in cutoffs}:
        own = [c for c in cutoffs if lower(c[1]) == login]
        messages = sum(found.get(c[0], 0) for c in own)
        expected.append((login, len(own) if len(own) > 1 else 0, messages, messages - found.get(min(own, key=lambda c: c[2])[0], 0)))
    assert sorted(tuple(r) for r in request_overlap_report(requests, archive).collect()) == sorted(expected)


def test_delays_of_a_busy_repository_are_ranked_exactly(spark):
    draw = random.Random(8)
    delays = {"busy": [int(draw.gauss(0, 30_000)) for _ in range(801)], None: [5], "two": [-10, 4095], "tied": [4096] * 9 + [0]}
    rows = []
    for repo, values in delays.items():
        for d in values:
            rows.append((f"u{len(rows)}", len(rows), repo, START, (START + dt.timedelta(seconds=d)).isoformat()))
    rows += [("x1", 9000, "busy", None, START.isoformat()), ("x2", 9001, "busy", START, "soon"), (rows[0][0], 9002, "two", START, START.isoformat())]
    found = commit_delay_by_repository(spark.createDataFrame(
        rows, "url string, seq long, repo_full_name string, event_time timestamp, committer_date string"))
    at = lambda values, p: sorted(values)[math.ceil(len(values) * p / 100) - 1]
    assert {tuple(r) for r in found.collect()} == {(repo, len(v), at(v, 50), at(v, 90)) for repo, v in delays.items()}


def test_quarantines_reports_and_metric_tables_are_written(spark, sf001, workdir):
    jobs = {"lines": requests.account_file_rejects, "requests": requests.request_decode_rejects,
            "commits": commit_tables.commit_decode_rejects, "report": commit_metrics.commit_log_validation}
    for name, job in jobs.items():
        rows = rows_of_spark(job(spark, sf001, f"{workdir}/{name}"))
        assert rows and rows_of_spark(spark.read.parquet(f"{workdir}/{name}").drop("run")) == rows
    for name, job in (("metric", commit_metrics.all_commit_metrics), ("table_name", commit_metrics.author_metrics_app)):
        written = job(spark, sf001, f"{workdir}/{name}")
        tables = {f.split("=")[-1] for run in os.scandir(f"{workdir}/{name}") for f in os.listdir(run.path) if "=" in f}
        assert tables == {r[0] for r in written.select(name).distinct().collect()}
