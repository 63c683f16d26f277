"""Streaming jobs equal their batch counterparts whatever the micro-batch
boundaries, also across restarts and a failure between a sink write and the
checkpoint commit."""

from __future__ import annotations

import time

import pytest

from commitpulse.operators import commits as C
from commitpulse.operators import dedup as D
from commitpulse.operators import metrics as M
from commitpulse.operators import ranking as R
from commitpulse.plans.stream_jobs import total_commits_app
from commitpulse.streaming import counters as CT
from commitpulse.streaming.jobs import CommitMetricStreams
from tests.helpers import LOG_SCHEMA, golden_log, golden_rows, rows_of_spark


def write_log_files(spark, log_dir: str, batches: list[int]) -> None:
    """One file per golden batch, written in seq order."""
    rows = golden_rows()
    for b in batches:
        part = [r for _, batch, r in rows if batch == b]
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{log_dir}/segment={b}")
        time.sleep(1.1)


def metric_values(streams: CommitMetricStreams) -> dict:
    return {(r.metric, r.key): r.value for r in streams.running_counts().collect()}


@pytest.fixture(scope="module")
def batch_results(spark):
    log = golden_log(spark)
    dec = C.decode_commits(log)
    first = D.first_commit_per_url(dec)
    flat = C.flat_commits(dec)
    latest = D.latest_commit_per_url(flat)
    return {
        "first": rows_of_spark(first),
        "latest": rows_of_spark(latest),
        "upsert": rows_of_spark(D.upsert_commit_table(log)),
        "daily_authors": rows_of_spark(M.daily_authors(D.commit_changelog(flat))),
        "by_author": {r.login: r.commits for r in M.commits_by_author(latest).collect()},
        "top": rows_of_spark(R.top_committers(M.commits_by_committer(first))),
    }


def test_stream_equals_batch_over_three_batches(spark, workdir, batch_results):
    log_dir = f"{workdir}/log"
    write_log_files(spark, log_dir, [0, 1, 2])
    streams = CommitMetricStreams(spark, log_dir, f"{workdir}/job", max_files_per_trigger=1)
    streams.run()
    assert rows_of_spark(streams.first_seen()) == batch_results["first"]
    assert rows_of_spark(streams.latest_commits()) == batch_results["latest"]
    assert rows_of_spark(streams.upsert_table()) == batch_results["upsert"]
    assert rows_of_spark(streams.daily_authors()) == batch_results["daily_authors"]
    assert rows_of_spark(streams.leaderboard()) == batch_results["top"]
    values = metric_values(streams)
    assert values[("total_commits", None)] == 8
    assert values[("total_committers", None)] == 7
    revised = {(r.table_name, r.day, r.login, r.language): r.commits
               for r in streams.revised_counts().collect()}
    by_login = {k[2]: v for k, v in revised.items() if k[0] == "commits_by_login"}
    assert by_login == {**batch_results["by_author"], "cy": 0}
    assert revised[("languages", None, None, "Rust")] == 0
    exported = {r.login: r.commits for r in streams.exported_author_counts().collect()}
    assert exported == by_login
    # Published totals never decrease and end at the batch answer.
    totals = [r.value for r in spark.read.parquet(f"{workdir}/job/metrics/counts")
              .where("metric = 'total_commits'").orderBy("batch_id").collect()]
    assert totals == sorted(totals) and totals[-1] == 8
    lines = {(r.topic, r.key): r.value for r in streams.report_lines().collect()}
    assert lines[("out-top5-committers", "top5-committers")] == (
        'top5_committers: "ann" (2), "bot" (2), "cy" (1), "eve" (1), "fay" (1)')
    assert lines[("out-languages-count", "null")] == "null: 1"


def test_restart_and_failure_between_write_and_commit(spark, workdir, monkeypatch,
                                                      batch_results):
    log_dir = f"{workdir}/log"
    write_log_files(spark, log_dir, [0, 1])
    work = f"{workdir}/job"
    stages = ("tracker", "first_counts", "revised", "committers")
    CommitMetricStreams(spark, log_dir, work, max_files_per_trigger=1).run(stages)

    write_log_files(spark, log_dir, [2])
    original = CT.handle_counts
    failed = []

    def write_then_fail(changed, batch_id, out):
        original(changed, batch_id, out)
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure after the sink write")

    monkeypatch.setattr(CT, "handle_counts", write_then_fail)
    with pytest.raises(Exception):
        CommitMetricStreams(spark, log_dir, work, max_files_per_trigger=1).run(stages)
    monkeypatch.setattr(CT, "handle_counts", original)

    resumed = CommitMetricStreams(spark, log_dir, work, max_files_per_trigger=1).run(stages)
    values = metric_values(resumed)
    assert values[("total_commits", None)] == 8
    assert values[("total_committers", None)] == 7
    assert values[("commits_by_committer", "ann")] == 2
    assert values[("commits_by_first_language", None)] == 1
    assert rows_of_spark(resumed.first_seen()) == batch_results["first"]


def test_files_in_any_seq_order_lose_no_url(spark, workdir, batch_results):
    """Each URL's records share a file, and the files arrive with the largest seqs first."""
    log_dir = f"{workdir}/log"
    rows = [r for _, _, r in golden_rows()]
    urls = sorted({r[2] for r in rows}, reverse=True)
    for n, part in enumerate([urls[:3], urls[3:5], urls[5:]]):
        spark.createDataFrame([r for r in rows if r[2] in part], LOG_SCHEMA).coalesce(1).write.parquet(
            f"{log_dir}/segment={n}")
        time.sleep(1.1)
    streams = CommitMetricStreams(spark, log_dir, f"{workdir}/job", max_files_per_trigger=1)
    streams.run(("tracker", "first_counts", "revised", "daily_authors"))
    assert rows_of_spark(streams.first_seen()) == batch_results["first"]
    assert rows_of_spark(streams.latest_commits()) == batch_results["latest"]
    assert rows_of_spark(streams.daily_authors()) == batch_results["daily_authors"]
    assert rows_of_spark(streams.leaderboard()) == batch_results["top"]
    counts = {r.login: r.commits for r in streams.revised_counts().where("table_name = 'commits_by_login'").collect()}
    assert {k: v for k, v in counts.items() if v} == batch_results["by_author"]


def test_total_commits_continue_from_saved_state(spark, workdir):
    totals = []
    for batches in ([0], [1, 2]):
        write_log_files(spark, f"{workdir}/commit_log.parquet", batches)
        totals.append([r.value for r in total_commits_app(spark, workdir, f"{workdir}/state").collect()])
    assert totals == [["total_commits: 4"], ["total_commits: 8"]]
