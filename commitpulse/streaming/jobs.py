"""The streaming metric jobs, run over a commit log location.

:class:`CommitMetricStreams` owns one working folder (checkpoints, state and
per-batch outputs). ``run()`` processes whatever the log holds beyond the last
run and stops, so calling it again after the log grew (or after a crash)
resumes from the checkpoints: seen URLs, counts and positions survive.

The result methods read the jobs' outputs back as batch DataFrames, each the
latest emitted value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.functions.json import JsonDoc, with_parsed_json
from commitpulse.functions.text import author_date_to_timestamp
from commitpulse.operators.ranking import (TOPIC_COMMITTERS, TOPIC_LANGUAGES, TOPIC_TOP5,
                                           TOPIC_TOTAL_COMMITS)
from commitpulse.sources.files import exists
from commitpulse.sources.keyed_log import read_log_stream
from commitpulse.streaming import counters as CT
from commitpulse.streaming import tracker as TR
from commitpulse.streaming.runner import (StreamJob, ensure_folder, latest_per_key, prepare_streaming,
                                          read_batches, run_until_caught_up, write_batch)

# Exported author lines are JSON objects {"key": login, "value": commits}.
EXPORT_SCHEMA = "key string, value long"

UPSERT_SCHEMA = ("url string, seq long, deleted boolean, author_login string, "
                 "author_date string, repository_language string")
REPORT_TOPICS = [TOPIC_TOTAL_COMMITS, TOPIC_COMMITTERS, TOPIC_LANGUAGES, TOPIC_TOP5]
STAGES = ("tracker", "first_counts", "revised", "daily_authors", "committers", "upsert")


def upsert_candidates(log_stream: DataFrame) -> DataFrame:
    """Deletions and timed decodable records, per key, for the upsert table."""
    doc = JsonDoc(F.col("value"))
    author_date = doc.string("$.author_date")
    rows = with_parsed_json(log_stream.where(F.col("key").isNotNull()), "value").select(
        F.col("key").alias("url"), "seq", F.col("value").isNull().alias("deleted"),
        doc.is_object.alias("_ok"), doc.string("$.author.login").alias("author_login"),
        author_date.alias("author_date"),
        doc.string("$.repository.language").alias("repository_language"))
    return rows.where(F.col("deleted")
                      | (F.col("_ok") & author_date_to_timestamp(F.col("author_date")).isNotNull()))


def upsert_state(candidates: DataFrame) -> DataFrame:
    """Latest candidate per URL, kept in the state store."""
    last = F.max(F.struct("seq", "deleted", "author_login", "author_date", "repository_language"))
    return (candidates.groupBy("url").agg(last.alias("last"))
            .select("url", "last.seq", "last.deleted", "last.author_login", "last.author_date",
                    "last.repository_language"))


class CommitMetricStreams:
    """All streaming metric jobs over one commit log, sharing a working folder.

    ``log`` is the folder of a log, or a stream of log records from any source, such as a topic.
    ``outputs`` names what the tracker derives for the other jobs; keep it the same for the life of
    ``work_dir``. ``from_requests`` says that the log is one that ingestion alone writes."""

    def __init__(self, spark: SparkSession, log: str | DataFrame, work_dir: str,
                 max_files_per_trigger: int | None = None, outputs: tuple[str, ...] = TR.OUTPUTS,
                 from_requests: bool = False):
        self.spark = prepare_streaming(spark)
        self.log = log
        self.work = work_dir.rstrip("/")
        self.max_files = max_files_per_trigger
        self.outputs = outputs
        self.from_requests = from_requests
        self.tracker_out = f"{self.work}/tracker"
        self.out = f"{self.work}/metrics"
        self.export_dir = f"{self.work}/export"
        ensure_folder(spark, self.out)

    def _checkpoint(self, stage: str) -> str:
        return f"{self.work}/checkpoints/{stage}"

    def _log(self) -> DataFrame:
        if isinstance(self.log, DataFrame):
            return self.log
        return read_log_stream(self.spark, self.log, self.max_files)

    def jobs(self, stages: tuple[str, ...] = STAGES) -> list[StreamJob]:
        """The chosen jobs, each after those it reads from."""
        s, source, out = self.spark, self.tracker_out, self.out
        jobs = []
        if set(stages) - {"upsert"}:
            jobs.append(TR.tracker_job(self._log(), source, self._checkpoint("tracker"), self.outputs, self.from_requests))
        if "first_counts" in stages or "committers" in stages:
            jobs.append(CT.running_counts_job(s, source, out, self._checkpoint("counts")))
        if "revised" in stages:
            jobs.append(CT.revised_counts_job(s, source, out, self._checkpoint("revised"), self.export_dir))
        if "daily_authors" in stages:
            jobs.append(CT.daily_authors_job(s, source, out, self._checkpoint("daily_authors")))
        if "late_arrivals" in stages:
            jobs.append(CT.late_arrivals_job(s, source, out, self._checkpoint("late_arrivals")))
        if "upsert" in stages:
            jobs.append(StreamJob(upsert_state(upsert_candidates(self._log())),
                                  lambda df, b: write_batch(df, f"{out}/upsert", b), self._checkpoint("upsert")))
        return jobs

    def run(self, stages: tuple[str, ...] = STAGES) -> "CommitMetricStreams":
        """Bring the chosen jobs up to date with the log, then stop."""
        run_until_caught_up(self.jobs(stages))
        return self

    # ----- results -----------------------------------------------------------------

    def first_seen(self) -> DataFrame:
        """Every emitted first-seen row (each URL exactly once)."""
        return read_batches(self.spark, f"{self.tracker_out}/first", TR.FIRST_SCHEMA).drop(
            "batch_id")

    def latest_commits(self) -> DataFrame:
        return latest_per_key(self.spark, f"{self.tracker_out}/latest", TR.LATEST_SCHEMA, ["url"])

    def running_counts(self) -> DataFrame:
        """(metric, key, value): total commits and committers, first-seen
        commits per committer and per first language."""
        return latest_per_key(self.spark, f"{self.out}/counts", CT.COUNT_SCHEMA,
                              ["metric", "key"])

    def leaderboard(self) -> DataFrame:
        """The last emitted top five: rank, login, commits."""
        tops = read_batches(self.spark, f"{self.out}/top5", CT.TOP_SCHEMA)
        last = tops.agg(F.max("batch_id").alias("last"))
        return tops.join(last, tops["batch_id"] == last["last"]).select("rank", "login", "commits")

    def revised_counts(self) -> DataFrame:
        """(table_name, day, login, language, commits) per author-metric group;
        groups emptied by revisions keep their last count, 0."""
        return latest_per_key(self.spark, f"{self.out}/revised", CT.REVISED_SCHEMA,
                              ["table_name", "day", "login", "language"])

    def daily_authors(self) -> DataFrame:
        return latest_per_key(self.spark, f"{self.out}/daily_authors", CT.DAILY_AUTHORS_SCHEMA,
                              ["day"])

    def late_arrivals(self) -> DataFrame:
        return latest_per_key(self.spark, f"{self.out}/late_arrivals", CT.LATE_SCHEMA, ["log_day"])

    def upsert_table(self) -> DataFrame:
        latest = latest_per_key(self.spark, f"{self.out}/upsert", UPSERT_SCHEMA, ["url"])
        return (latest.where(~F.col("deleted"))
                .select("url", "seq", "author_login", "author_date", "repository_language"))

    def report_updates(self) -> DataFrame:
        """Every update line published to the four output logs:
        (topic, key, value, batch_id)."""
        logs = [read_batches(self.spark, CT.log_folder(self.out, topic), "key string, value string")
                .select(F.lit(topic).alias("topic"), "key", "value", "batch_id")
                for topic in REPORT_TOPICS]
        out = logs[0]
        for log in logs[1:]:
            out = out.unionByName(log)
        return out

    def report_lines(self) -> DataFrame:
        """The latest update per (topic, key): the current metric lines."""
        updates = self.report_updates()
        latest = updates.groupBy("topic", "key").agg(
            F.max_by("value", "batch_id").alias("value"))
        return latest.select("topic", "key", "value")

    def exported_author_counts(self) -> DataFrame:
        """The author export read back: the latest line per login."""
        return read_exported(self.spark, self.export_dir)


def read_batches_json(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, folder):
        return spark.createDataFrame([], f"{EXPORT_SCHEMA}, batch_id long")
    return spark.read.schema(f"{EXPORT_SCHEMA}, batch_id long").json(folder)


def read_exported(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exported author lines read back: the latest line per login."""
    exported = read_batches_json(spark, export_dir)
    return (exported.groupBy("key").agg(F.max_by("value", "batch_id").alias("commits"))
            .select(F.col("key").alias("login"), "commits"))
