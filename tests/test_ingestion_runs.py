"""Ingestion by several workers, ingestion of missing commits only, and families of forks."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitpulse.operators import ingest, states
from commitpulse.operators.commits import decode_commits
from commitpulse.operators.forks import fork_families
from commitpulse.plans import ingestion, log_jobs
from commitpulse.plans.stream_jobs import requests_to_metrics
from commitpulse.sources import keyed_log as KL
from commitpulse.streaming.ingest import run_request_stream


def messages(df, *columns):
    return Counter((*(r[c] for c in columns), json.dumps(json.loads(r.value), sort_keys=True)) for r in df.collect())


def test_workers_append_every_message_once_also_after_a_stop(spark, odd_dir, workdir, monkeypatch):
    log, state = f"{workdir}/log", f"{workdir}/state"
    expected = messages(ingestion.publish_commits(spark, odd_dir), "request_seq", "key")
    append, calls = KL.append_keyed_log, []

    def stops_once(*args, **kwargs):
        calls.append(kwargs["segment"])
        if len(calls) == 2:
            raise RuntimeError("worker stopped")
        return append(*args, **kwargs)

    monkeypatch.setattr(KL, "append_keyed_log", stops_once)
    with pytest.raises(RuntimeError):
        log_jobs.expand_requests_to_commits(spark, odd_dir, log, state, workers=3)
    appended = log_jobs.expand_requests_to_commits(spark, odd_dir, log, state, workers=2)
    assert len(set(calls)) == 3
    assert messages(appended, "request_seq", "key") == expected
    stored = KL.read_log(spark, log)
    assert stored.count() == stored.select("seq").distinct().count() == sum(expected.values())
    assert log_jobs.expand_requests_to_commits(spark, odd_dir, log, state, workers=3).count() == 0


def test_only_missing_commits_are_appended(spark, odd_dir, workdir):
    published = ingestion.publish_commits(spark, odd_dir).drop("request_seq").dropDuplicates(["key"]).orderBy("key").collect()
    deleted, broken, held, *missing = published
    # Made up for the test: one deleted commit, one with a broken message, one that the log holds.
    rows = [(deleted.key, None), (broken.key, "{"), (held.key, "{}"), (None, held.value)]
    KL.append_keyed_log(spark, f"{workdir}/log", spark.createDataFrame(rows, "key string, value string"), ["key"])
    run = lambda: log_jobs.append_missing_commits(spark, odd_dir, f"{workdir}/log", f"{workdir}/rejects")
    appended = run()
    assert messages(appended, "key") == messages(spark.createDataFrame([broken, *missing]), "key")
    assert appended.agg(F.min("seq")).first()[0] == 4
    assert run().count() == 0


def test_a_long_chain_of_forks_is_one_family(spark):
    # Repository i shares one commit with i + 1; names are dealt so that neighbours aren't sorted.
    name = lambda i: f"https://host/repos/o/{i * 37 % 101:03d}/commits/x/comments"
    rows = [(f"s{i}", name(j)) for i in range(60) for j in (i, i + 1)] + [("alone", name(90)), ("alone", name(90)), ("own", name(3))]
    found = {r.repo_full_name: r[1:] for r in fork_families(spark.createDataFrame(rows, "sha string, comments_url string")).collect()}
    chain = [f"o/{i * 37 % 101:03d}" for i in range(61)]
    assert all(found[c][0] == min(chain) and found[c][1] == 61 and found[c][3] == 61 for c in chain)
    assert found[chain[0]][2] == 1 and found[chain[3]][2] == 3
    assert found[f"o/{90 * 37 % 101:03d}"] == (f"o/{90 * 37 % 101:03d}", 1, 1, 1)


@pytest.fixture()
def busy_account(spark, workdir):
    """Tables in which eight requests ask for one account with six commits; made up for the test."""
    at = dt.datetime(2024, 6, 30)
    commits = [(f"u{i}", f"s{i}", f"https://host/repos/o/{i % 2}/commits/x/comments", "Ann", "ann", at, at) for i in range(6)]
    requests = [(i, i % 2, "ann", json.dumps({"login": "aNN", "interval": f"{i + 1}w"}), at) for i in range(8)]
    tables = {
        "commit_archive": (commits, "url string, sha string, comments_url string, author_login string, committer_login string, "
                                    "author_ts timestamp, committer_ts timestamp"),
        "request_log": (requests, "seq long, log_partition int, key string, value string, log_time timestamp"),
        "repositories": ([("o/1", "Go", 1, 2)], "full_name string, language string, stargazers_count long, forks_count long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def copies_in_a_row(log, copies=8):
    """Whether the log holds each of the six commits ``copies`` times, one after another."""
    keys = [r.key for r in log.orderBy("seq").collect()]
    return len(keys) == 6 * copies and [key for key, _ in itertools.groupby(keys)] == [f"u{i}" for i in range(6)]


def test_workers_keep_the_messages_of_a_commit_together(spark, busy_account, workdir):
    log_jobs.expand_requests_to_commits(spark, busy_account, f"{workdir}/log", f"{workdir}/state", workers=2)
    segments = [r.segment for r in spark.read.parquet(f"{workdir}/log").select("segment").distinct().collect()]
    logs = [KL.read_log(spark, f"{workdir}/log/segment={name}") for name in segments]
    assert sum(log.count() for log in logs) == 48
    assert all(copies_in_a_row(log, log.count() // 6) for log in logs)


def test_one_worker_keeps_the_messages_of_a_commit_together(spark, busy_account, workdir):
    log_jobs.expand_requests_to_commits(spark, busy_account, f"{workdir}/log", f"{workdir}/state")
    assert copies_in_a_row(KL.read_log(spark, f"{workdir}/log"))


def test_streams_keep_the_messages_of_a_commit_together(spark, busy_account, workdir):
    read = lambda name: spark.read.parquet(f"{workdir}/{name}.parquet")
    run_request_stream(spark, f"{workdir}/request_log.parquet", read("commit_archive"), read("repositories"), f"{workdir}/log", f"{workdir}/work")
    assert copies_in_a_row(KL.read_log(spark, f"{workdir}/log"))


def test_ingestion_with_metrics_counts_commits_that_are_logged_together(spark, busy_account, workdir):
    read = lambda name: spark.read.parquet(f"{workdir}/{name}.parquet")
    metrics = requests_to_metrics(spark, f"{workdir}/request_log.parquet", read("commit_archive"), read("repositories"), f"{workdir}/work")
    assert copies_in_a_row(KL.read_log(spark, f"{workdir}/work/commit_log"))
    assert [r.value for r in metrics.where("metric = 'total_commits'").collect()] == [6]


@pytest.mark.parametrize("shared_requests", [0, 1 << 23])
def test_commits_are_numbered_once_for_all_their_requests(spark, workdir, monkeypatch, shared_requests):
    monkeypatch.setattr(ingest, "SHARED_REQUESTS", shared_requests)
    monkeypatch.setattr(ingest, "REQUEST_BLOCK", 2)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    # Seven requests for one account, two of them equal and two with one cutoff, and one for another account.
    asked = [(1, "Ann", day(4)), (2, "ann", day(1)), (3, "ANN", day(2)), (4, "ann", day(2)), (5, "ann", day(3)), (5, "ann", day(3)),
             (6, "ann", day(9)), (7, "bob", day(0))]
    cutoffs = spark.createDataFrame(asked, "seq long, login string, cutoff timestamp")
    name = lambda i: f"https://host/repos/o/r{i}/commits/x/comments"
    commits = [(f"u{i}", f"s{i}", name(i), author, "c", day(i), day(i)) for i in range(7) for author in ("aNN", "bob", "eve")]
    archive = spark.createDataFrame(commits, "url string, sha string, comments_url string, author_login string, committer_login string, "
                                             "author_ts timestamp, committer_ts timestamp")
    repositories = spark.createDataFrame([("o/r3", "Go", 1, 2)], "full_name string, language string, stargazers_count long, forks_count long")
    expected = Counter((seq, c[0], c[3]) for seq, login, cutoff in asked for c in commits if c[3].lower() == login.lower() and c[5] > cutoff)
    # One row for each commit found, however many requests find it.
    once = ingest.requested_messages(cutoffs, archive, repositories)
    assert once.count() == 11 and once.agg(F.sum("copies")).first()[0] == sum(expected.values())
    appended = ingest.append_requested_messages(cutoffs, archive, repositories, f"{workdir}/log", "a")
    rows = appended.orderBy("seq").collect()
    assert Counter((r.request_seq, r.key, json.loads(r.value)["author"]["login"]) for r in rows) == expected
    assert [r.seq for r in rows] == list(range(len(rows)))
    log = KL.read_log(spark, f"{workdir}/log")
    kept = ingest.one_of_each_message(log)
    assert kept.count() == 11
    state = lambda df: states.joined_states(states.fold_records(decode_commits(df)), spark.createDataFrame([], states.STATE_SCHEMA))
    for rows_of in (states.first_seen, states.current_rows):
        assert Counter(rows_of(state(kept)).collect()) == Counter(rows_of(state(log)).collect())
