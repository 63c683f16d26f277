"""Streaming jobs over the tables in a folder, each run until it has caught up
with the log; they return their results read back as batch DataFrames. The
``*_app`` jobs continue from ``state_dir`` when given one; otherwise a job
starts in a fresh working folder under the session's shared folder."""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.functions.intervals import DEFAULT_AS_OF
from commitpulse.operators.ranking import (TOPIC_COMMITTERS, TOPIC_LANGUAGES, TOPIC_TOP5,
                                           TOPIC_TOTAL_COMMITS)
from commitpulse.plans.log_jobs import new_workdir
from commitpulse.sources.tables import (COMMIT_ARCHIVE, COMMIT_LOG, REPOSITORIES, REQUEST_LOG,
                                        read_table, table_path)
from commitpulse.sources.keyed_log import read_log_stream
from commitpulse.streaming.ingest import appended_messages, request_job, run_request_stream
from commitpulse.streaming.jobs import CommitMetricStreams
from commitpulse.streaming.runner import run_until_caught_up, run_until_stopped
from commitpulse.streaming.tracker import OUTPUTS


COUNTED = ("first", "committers")


def metric_streams(spark: SparkSession, base_dir: str, job: str, state_dir: str | None = None,
                   outputs: tuple[str, ...] = OUTPUTS) -> CommitMetricStreams:
    return CommitMetricStreams(spark, table_path(base_dir, COMMIT_LOG),
                               state_dir or new_workdir(spark, job), outputs=outputs)


def stream_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_streams(spark, base_dir, "stream_first_seen", outputs=("first",)).run(("tracker",)).first_seen()


def stream_latest_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_latest_commits", outputs=("latest",)).run(("tracker",))
            .latest_commits())


def stream_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_running_counts", outputs=COUNTED)
            .run(("tracker", "first_counts", "committers")).running_counts())


def stream_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_leaderboard", outputs=COUNTED)
            .run(("tracker", "first_counts")).leaderboard())


def stream_upsert_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_streams(spark, base_dir, "stream_upsert_table").run(("upsert",)).upsert_table()


def stream_revised_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_revised_counts", outputs=("deltas",))
            .run(("tracker", "revised")).revised_counts())


def stream_daily_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_daily_authors", outputs=("pairs",))
            .run(("tracker", "daily_authors")).daily_authors())


def stream_export_author_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_export_author_counts", outputs=("deltas",))
            .run(("tracker", "revised")).exported_author_counts())


def stream_late_commit_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "stream_late_commit_arrivals", outputs=("first",))
            .run(("tracker", "late_arrivals")).late_arrivals())


# The author tables whose metric has another name.
REVISED_METRICS = {"commits_by_login": "commits_by_author", "commiters_by_day_login": "commits_by_day_author",
                   "languages": "commits_by_latest_language"}


def revised_metrics(streams: CommitMetricStreams) -> DataFrame:
    """(metric, key1, key2, value) of all author tables, from one read of their counts. Groups that
    revisions have emptied are left out."""
    # The columns that a table doesn't group by are NULL.
    return (streams.revised_counts().where("commits > 0").replace(REVISED_METRICS, subset="table_name")
            .select(F.col("table_name").alias("metric"), F.coalesce("day", "login", "language").alias("key1"),
                    F.when(F.col("day").isNotNull(), F.col("login")).alias("key2"), F.col("commits").alias("value")))


def resumed_metrics(streams: CommitMetricStreams) -> DataFrame:
    """Committer metrics plus commits per author and per day, as
    (metric, key, value), from a job's outputs."""
    author_metrics = revised_metrics(streams).where(F.col("metric").isin("commits_by_author", "daily_commits"))
    return streams.running_counts().unionByName(author_metrics.select("metric", F.col("key1").alias("key"), "value"))


def stream_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the committer and author metric jobs, stop, and start them again
    from their checkpoints: the second run finds its state and positions and
    adds nothing twice."""
    outputs = (*COUNTED, "deltas")
    streams = metric_streams(spark, base_dir, "stream_resume", outputs=outputs)
    stages = ("tracker", "first_counts", "revised", "committers")
    streams.run(stages)
    restarted = CommitMetricStreams(spark, streams.log, streams.work, outputs=outputs)
    restarted.run(stages)
    return resumed_metrics(restarted)


def metric_update_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    return (metric_streams(spark, base_dir, "metric_update_sink", outputs=COUNTED)
            .run(("tracker", "first_counts", "committers")).report_lines())


def _app_lines(spark: SparkSession, base_dir: str, job: str, topic: str,
               stages: tuple[str, ...], state_dir: str | None) -> DataFrame:
    lines = metric_streams(spark, base_dir, job, state_dir, COUNTED).run(stages).report_lines()
    return lines.where(F.col("topic") == topic).select("key", "value")


def total_commits_app(spark: SparkSession, base_dir: str,
                      state_dir: str | None = None) -> DataFrame:
    return _app_lines(spark, base_dir, "total_commits_app", TOPIC_TOTAL_COMMITS,
                      ("tracker", "first_counts"), state_dir)


def committers_count_app(spark: SparkSession, base_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    return _app_lines(spark, base_dir, "committers_count_app", TOPIC_COMMITTERS, ("committers",), state_dir)


def languages_count_app(spark: SparkSession, base_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    return _app_lines(spark, base_dir, "languages_count_app", TOPIC_LANGUAGES,
                      ("tracker", "first_counts"), state_dir)


def top5_committers_app(spark: SparkSession, base_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    return _app_lines(spark, base_dir, "top5_committers_app", TOPIC_TOP5,
                      ("tracker", "first_counts"), state_dir)


def stream_requests_to_commits(spark: SparkSession, base_dir: str,
                               as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    work = new_workdir(spark, "stream_requests_to_commits")
    commit_log_path = f"{work}/commit_log"
    run_request_stream(spark, table_path(base_dir, REQUEST_LOG),
                       read_table(spark, base_dir, COMMIT_ARCHIVE),
                       read_table(spark, base_dir, REPOSITORIES), commit_log_path, work, as_of)
    return appended_messages(spark, commit_log_path).select("request_seq", "key", "value")


METRIC_STAGES = ("tracker", "first_counts", "revised", "daily_authors")


def stored_metrics(streams: CommitMetricStreams) -> DataFrame:
    """All metrics of a job as they stand: (metric, key1, key2, value). Groups that revisions have
    emptied are left out, and the two totals are 0 before the first commit."""
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, metric: str, key1, key2, value: str) -> DataFrame:
        return df.select(F.lit(metric).alias("metric"), key1.alias("key1"), key2.alias("key2"), F.col(value).alias("value"))

    totals = streams.spark.createDataFrame([("total_commits", 0), ("total_committers", 0)], "metric string, value long")
    counts = (streams.running_counts().select("metric", F.col("key").alias("key1"), none.alias("key2"), "value")
              .unionByName(totals.select("metric", none.alias("key1"), none.alias("key2"), "value"))
              .groupBy("metric", "key1", "key2").agg(F.max("value").alias("value")))
    parts = [revised_metrics(streams),
             rows(streams.daily_authors(), "daily_authors", F.col("day"), none, "authors"),
             rows(streams.leaderboard(), "top_committers", F.col("login"), F.col("rank").cast("string"), "commits")]
    return functools.reduce(DataFrame.unionByName, parts, counts)


def refresh_commit_metrics(spark: SparkSession, log: str | DataFrame, state_dir: str) -> DataFrame:
    """Bring the metric tables below ``state_dir`` up to date with the log and return them.

    A run reads the records that no earlier run has taken, whatever the length of the log, and moves
    revised commits between their groups. A run that broke off is continued by the next one."""
    return stored_metrics(CommitMetricStreams(spark, log, state_dir).run(METRIC_STAGES))


def requests_to_metrics(spark: SparkSession, requests: str | DataFrame, archive: DataFrame, repositories: DataFrame,
                        work_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                        stop: Callable[[], bool] | None = None, every: str = "10 seconds") -> DataFrame:
    """Ingestion and metrics together: requests stream into a commit log below ``work_dir``, and the
    metric jobs read that log as it grows.

    Without ``stop`` the jobs run until they have caught up with the requests; with it they run side
    by side until it is true. Either way a later call continues from the saved progress.
    Returns the current metrics as (metric, key, value)."""
    commit_log = f"{work_dir}/commit_log"
    source = requests if isinstance(requests, DataFrame) else read_log_stream(spark, requests)
    ingestion = request_job(source, archive, repositories, commit_log, f"{work_dir}/ingestion", as_of)
    metrics = CommitMetricStreams(spark, commit_log, f"{work_dir}/metrics", from_requests=True)
    jobs = [ingestion, *metrics.jobs(("tracker", "first_counts", "revised"))]
    if stop:
        run_until_stopped(jobs, stop, every)
    else:
        run_until_caught_up(jobs)
    return resumed_metrics(metrics)


def stream_requests_to_metrics(spark: SparkSession, base_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``requests_to_metrics`` over the tables, until caught up."""
    return requests_to_metrics(spark, table_path(base_dir, REQUEST_LOG), read_table(spark, base_dir, COMMIT_ARCHIVE),
                               read_table(spark, base_dir, REPOSITORIES), new_workdir(spark, "stream_requests_to_metrics"), as_of)
