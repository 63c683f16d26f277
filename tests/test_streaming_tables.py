"""The streaming jobs over the sf0.01 and odd commit logs equal the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commitpulse.operators import states as ST
from commitpulse.operators import summary as S
from commitpulse.operators.commits import decode_commits
from commitpulse.plans import commit_metrics as cm
from commitpulse.plans import commit_tables as ct
from commitpulse.plans import stream_jobs as sj
from commitpulse.plans.stream_jobs import metric_streams, resumed_metrics
from commitpulse.streaming import tracker
from tests.helpers import golden_log, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_equal_batch_jobs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    streams = metric_streams(spark, base, "stream-vs-batch").run()
    assert rows_of_spark(streams.first_seen()) == rows_of_spark(ct.first_commit_per_url(spark, base))
    assert rows_of_spark(streams.latest_commits()) == rows_of_spark(
        ct.latest_commit_per_url(spark, base))
    assert rows_of_spark(streams.upsert_table()) == rows_of_spark(
        ct.upsert_commit_table(spark, base))
    assert rows_of_spark(streams.daily_authors()) == rows_of_spark(cm.daily_authors(spark, base))
    assert rows_of_spark(streams.leaderboard()) == rows_of_spark(cm.top_committers(spark, base))
    assert rows_of_spark(streams.running_counts()) == rows_of_spark(
        cm.metrics_as_of_seq(spark, base))
    revised = streams.revised_counts()
    current = revised.where(F.col("commits") > 0)
    tables = S.author_metric_tables(ct.latest(spark, base), ct.changelog(spark, base))
    expected = tables.where(F.col("table_name") != "commiters")
    assert rows_of_spark(current) == rows_of_spark(expected)
    assert revised.where(F.col("commits") < 0).count() == 0
    lines = rows_of_spark(streams.report_lines())
    batch_lines = cm.metric_report_lines(spark, base).unionByName(
        cm.top_committers_report(spark, base).select(F.lit("out-top5-committers").alias("topic"),
                                                     "key", "value"))
    assert lines == rows_of_spark(batch_lines)
    assert rows_of_spark(resumed_metrics(streams)) == rows_of_spark(sj.stream_resume(spark, base))


def test_stream_export_equals_batch_export(spark, sf001):
    exported = rows_of_spark(sj.stream_export_author_counts(spark, sf001))
    assert exported == rows_of_spark(cm.export_author_counts_in_workdir(spark, sf001))


def test_stream_jobs_over_four_micro_batches_equal_batch_jobs(spark, sf001, workdir):
    import time

    from commitpulse.sources.keyed_log import read_log
    from commitpulse.streaming.jobs import CommitMetricStreams

    log = read_log(spark, f"{sf001}/commit_log.parquet")
    bounds = log.agg(F.percentile_approx("seq", [0.25, 0.5, 0.75])).first()[0]
    edges = [None, *bounds, None]
    log_dir = f"{workdir}/log"
    for i in range(4):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{log_dir}/segment={i}")
        time.sleep(1.1)
    streams = CommitMetricStreams(spark, log_dir, f"{workdir}/job", max_files_per_trigger=1).run()
    assert rows_of_spark(streams.first_seen()) == rows_of_spark(ct.first_commit_per_url(spark, sf001))
    assert rows_of_spark(streams.latest_commits()) == rows_of_spark(
        ct.latest_commit_per_url(spark, sf001))
    assert rows_of_spark(streams.upsert_table()) == rows_of_spark(
        ct.upsert_commit_table(spark, sf001))
    assert rows_of_spark(streams.daily_authors()) == rows_of_spark(cm.daily_authors(spark, sf001))
    assert rows_of_spark(streams.leaderboard()) == rows_of_spark(cm.top_committers(spark, sf001))
    assert rows_of_spark(streams.running_counts()) == rows_of_spark(
        cm.metrics_as_of_seq(spark, sf001))
    current = streams.revised_counts().where(F.col("commits") > 0)
    tables = S.author_metric_tables(ct.latest(spark, sf001), ct.changelog(spark, sf001))
    assert rows_of_spark(current) == rows_of_spark(tables.where(F.col("table_name") != "commiters"))
    exported = rows_of_spark(streams.exported_author_counts())
    assert exported == rows_of_spark(cm.export_author_counts_in_workdir(spark, sf001))
    batches = spark.read.parquet(f"{workdir}/job/tracker/committers").select("batch_id").distinct().count()
    assert batches == 4


def test_records_read_once_are_not_kept(spark, workdir, monkeypatch):
    kept = lambda: len(spark.sparkContext._jsc.getPersistentRDDs())
    before, during, write = kept(), [], tracker.write_batch

    def counted(*args):
        write(*args)
        during.append(kept() - before)

    monkeypatch.setattr(tracker, "write_batch", counted)
    tracker.handle_batch(golden_log(spark), 0, workdir, ("first",))
    assert during == [1, 1]
    assert spark.read.parquet(f"{workdir}/first").count() == 8


def test_a_first_batch_is_not_joined_with_earlier_states(spark, workdir):
    batch = ST.fold_records(decode_commits(golden_log(spark)))
    joined = ST.joined_states(batch, tracker.states_before(spark, workdir, 0))
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == joined.where("old IS NULL AND new.first.seq IS NOT NULL").count() == 8
