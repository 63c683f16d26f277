"""Jobs that run until stopped, ingestion and metrics together, and metrics refreshed from new records."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time

from pyspark.sql import functions as F

from commitpulse.operators.commits import decode_commits
from commitpulse.operators.summary import all_metrics
from commitpulse.plans import ingestion, stream_jobs
from commitpulse.sources.files import exists
from commitpulse.sources.keyed_log import LOG_SCHEMA as SCHEMA
from commitpulse.sources.keyed_log import read_log, read_log_stream
from commitpulse.sources.tables import COMMIT_LOG, read_table
from commitpulse.streaming import tracker
from commitpulse.streaming.jobs import CommitMetricStreams
from commitpulse.streaming.runner import run_until_stopped
from tests.helpers import LOG_SCHEMA, commit_message, golden_log, golden_rows, rows_of_spark


def batch_metrics(spark, log):
    return rows_of_spark(all_metrics(decode_commits(log)))


def test_refresh_equals_a_full_run_wherever_the_log_is_cut(spark, sf001, workdir):
    log = read_table(spark, sf001, COMMIT_LOG)
    cuts = log.agg(F.percentile_approx("seq", [0.1, 0.7])).first()[0]
    for n, part in enumerate([f"seq <= {cuts[0]}", f"seq > {cuts[0]} AND seq <= {cuts[1]}", f"seq > {cuts[1]}"]):
        log.where(part).write.parquet(f"{workdir}/log/segment={n}")
        metrics = stream_jobs.refresh_commit_metrics(spark, f"{workdir}/log", f"{workdir}/state")
    expected = batch_metrics(spark, log)
    assert rows_of_spark(metrics) == expected
    # Nothing new: a further run changes nothing.
    assert rows_of_spark(stream_jobs.refresh_commit_metrics(spark, f"{workdir}/log", f"{workdir}/state")) == expected


def test_state_does_not_grow_with_redeliveries(spark, workdir, monkeypatch):
    """One URL is delivered 10,000 times, in batches that are also compacted on the way."""
    monkeypatch.setattr(tracker, "COMPACT_AFTER", 2)
    message = commit_message("ann", "ann", "u1", "2024-01-01T09:00:00", "Go")
    out = f"{workdir}/tracker"
    for batch in range(5):
        rows = [(batch * 2000 + i, 0, "u1", message, dt.datetime(2024, 1, 5)) for i in range(2000)]
        tracker.handle_batch(spark.createDataFrame(rows, LOG_SCHEMA), batch, out)
    state = tracker.states_before(spark, out, 5).collect()
    assert [(r.url, r.first.seq, r.login.value) for r in state] == [("u1", 0, "ann")]
    assert spark.read.parquet(f"{out}/first").count() == 1
    deltas = spark.read.parquet(f"{out}/deltas").where("delta <> 0")
    assert {(r.table_name, r.delta, r.batch_id) for r in deltas.collect()} == {
        (t, 1, 0) for t in ("daily_commits", "commits_by_login", "commiters_by_day_login", "languages")}


def test_jobs_take_new_files_until_stopped(spark, workdir):
    log, signal = f"{workdir}/log", f"{workdir}/stop"
    rows = golden_rows()
    write = lambda n: (spark.createDataFrame([r for _, b, r in rows if b == n], LOG_SCHEMA).coalesce(1)
                       .write.parquet(f"{log}/segment={n}"))
    write(0)
    # A stream made by the caller, as it would be for a topic.
    streams = CommitMetricStreams(spark, read_log_stream(spark, log), f"{workdir}/job")
    total = lambda: {r.metric: r.value for r in streams.running_counts().where("key IS NULL").collect()}.get("total_commits")
    failed = []

    def feed():
        try:
            for n, commits in ((1, 4), (2, 6), (None, 8)):
                deadline = time.time() + 240
                while total() != commits:
                    assert time.time() < deadline
                    time.sleep(1)
                if n:
                    write(n)
        except BaseException as e:
            failed.append(e)
        finally:
            open(signal, "w").close()

    feeder = threading.Thread(target=feed)
    feeder.start()
    run_until_stopped(streams.jobs(("tracker", "first_counts")), lambda: exists(spark, signal), every="1 second")
    feeder.join()
    assert not failed and total() == 8 and os.path.exists(signal)
    assert not spark.streams.active


def test_requests_in_portions_with_restarts(spark, sf001, workdir):
    requests = read_log(spark, f"{sf001}/request_log.parquet")
    archive, repositories = ingestion.archive(spark, sf001), ingestion.repositories(spark, sf001)
    middle = requests.agg(F.percentile_approx("seq", 0.4)).first()[0]
    for n, part in enumerate([f"seq <= {middle}", f"seq > {middle}"]):
        requests.where(part).write.parquet(f"{workdir}/requests/segment={n}")
        found = stream_jobs.requests_to_metrics(spark, f"{workdir}/requests", archive, repositories, f"{workdir}/job")
    messages = ingestion.publish_commits(spark, sf001).select(
        F.monotonically_increasing_id().alias("seq"), F.lit(0).alias("log_partition"), "key", "value", F.current_timestamp().alias("log_time"))
    expected = all_metrics(decode_commits(spark.createDataFrame(messages.collect(), SCHEMA)))
    wanted = ["total_commits", "total_committers", "commits_by_committer", "commits_by_first_language", "commits_by_author", "daily_commits"]
    assert rows_of_spark(found) == rows_of_spark(expected.where(F.col("metric").isin(wanted)).select("metric", F.col("key1").alias("key"), "value"))


def test_golden_log_refresh(spark, workdir):
    golden_log(spark).write.parquet(f"{workdir}/log/segment=0")
    assert rows_of_spark(stream_jobs.refresh_commit_metrics(spark, f"{workdir}/log", f"{workdir}/state")) == batch_metrics(spark, golden_log(spark))


def test_stored_metrics_read_the_revised_counts_once(spark, workdir):
    """The second portion empties groups, and has a commit without author and language."""
    for n in (0, 1):
        rows = [r for _, batch, r in golden_rows() if (batch > 0) == n]
        if n:
            rows.append((12, 0, "u9", commit_message("ann", None, "u9", "2024-01-04T09:00:00", None), dt.datetime(2024, 1, 6)))
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{workdir}/log/segment={n}")
        metrics = stream_jobs.refresh_commit_metrics(spark, f"{workdir}/log", f"{workdir}/state")
    assert rows_of_spark(metrics) == batch_metrics(spark, read_log(spark, f"{workdir}/log"))
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [table_name") == 1


def test_resumed_metrics_read_the_revised_counts_once(spark, workdir):
    without_names = (12, 0, "u9", commit_message(None, None, "u9", "2024-01-04T09:00:00", None), dt.datetime(2024, 1, 6))
    log = golden_log(spark).union(spark.createDataFrame([without_names], LOG_SCHEMA))
    log.write.parquet(f"{workdir}/{COMMIT_LOG}.parquet")
    found = stream_jobs.stream_resume(spark, workdir)
    left_out = ("daily_authors", "commits_by_day_author", "commits_by_latest_language", "top_committers")
    assert rows_of_spark(found) == [(metric, key, value) for metric, key, _, value in batch_metrics(spark, log) if metric not in left_out]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [table_name") == 1
