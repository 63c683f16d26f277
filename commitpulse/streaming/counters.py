"""Metric streams fed by the commit tracker's per-batch outputs.

Each counter is one native streaming aggregate in update mode whose state
holds one count per group; Spark aggregates map-side within a micro-batch, so
a hot committer or day costs one partial count per task.

* running counts: total commits, commits per committer and per first
  language, summed from the tracker's ``first`` rows, and total committers
  from its deduplicated committer logins, in one aggregate; also keeps the top
  five committers (counts only grow, so the new top five always lies within
  the old top five plus the groups that changed)
* revised counts: the author tables, summed from the tracker's +1/-1 deltas,
  so a revised commit leaves its old group (which may fall to 0)
* daily authors: distinct (day, login) pairs, then a count per day

The counting jobs also append each batch's changed values as keyed report
lines to four output logs (``logs/<topic>``), one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.functions.text import json_quote_or_null
from commitpulse.operators.quality import late_commit_arrivals
from commitpulse.operators.ranking import (KEY_COMMITTERS, KEY_TOTAL_COMMITS, TOP_K,
                                           TOPIC_COMMITTERS, TOPIC_LANGUAGES, TOPIC_TOP5,
                                           TOPIC_TOTAL_COMMITS, number_ranking, ranking_order,
                                           top_committers_report)
from commitpulse.streaming.runner import StreamJob, batch_path, latest_batch_before, write_batch
from commitpulse.streaming.tracker import (COMMITTER_SCHEMA, DELTA_SCHEMA, FIRST_SCHEMA,
                                          PAIR_SCHEMA)

COUNT_SCHEMA = "metric string, key string, value long"
TOP_SCHEMA = "rank int, login string, commits long"
REVISED_SCHEMA = "table_name string, day string, login string, language string, commits long"
DAILY_AUTHORS_SCHEMA = "day string, authors long"
LATE_SCHEMA = "log_day string, commits long, late_commits long, oldest_event_day string"


def _folder_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.readStream.schema(f"{schema}, batch_id long").parquet(folder).drop("batch_id")


def _next_top(changed: DataFrame, previous: DataFrame) -> DataFrame:
    """Top five from the previous top five and the changed committer counts."""
    candidates = (changed.where(F.col("metric") == "commits_by_committer")
                  .select(F.col("key").alias("login"), F.col("value").alias("commits"))
                  .unionByName(previous.select("login", "commits"))
                  .groupBy("login").agg(F.max("commits").alias("commits")))
    return number_ranking(candidates.orderBy(*ranking_order()).limit(TOP_K))


def log_folder(out: str, topic: str) -> str:
    """The output log of one report topic."""
    return f"{out}/logs/{topic}"


def count_update_lines(changed: DataFrame) -> DataFrame:
    """Changed counts rendered as keyed report lines (topic, key, value)."""
    value = F.col("value").cast("string")
    language_key = json_quote_or_null(F.col("key"))
    total = (changed.where(F.col("metric") == "total_commits")
             .select(F.lit(TOPIC_TOTAL_COMMITS).alias("topic"),
                     F.lit(KEY_TOTAL_COMMITS).alias("key"),
                     F.concat(F.lit("total_commits: "), value).alias("value")))
    committers = (changed.where(F.col("metric") == "total_committers")
                  .select(F.lit(TOPIC_COMMITTERS).alias("topic"),
                          F.lit(KEY_COMMITTERS).alias("key"),
                          F.concat(F.lit("total_committers: "), value).alias("value")))
    languages = (changed.where(F.col("metric") == "commits_by_first_language")
                 .select(F.lit(TOPIC_LANGUAGES).alias("topic"), language_key.alias("key"),
                         F.concat(language_key, F.lit(": "), value).alias("value")))
    return total.unionByName(committers).unionByName(languages)


def publish_updates(lines: DataFrame, out: str, batch_id: int, topics: list[str]) -> None:
    """Append this batch's update lines to each topic's output log."""
    for topic in topics:
        write_batch(lines.where(F.col("topic") == topic).select("key", "value"),
                    log_folder(out, topic), batch_id)


def handle_counts(changed: DataFrame, batch_id: int, out: str) -> None:
    spark = changed.sparkSession
    changed = changed.persist()
    try:
        write_batch(changed, f"{out}/counts", batch_id)
        publish_updates(count_update_lines(changed), out, batch_id,
                        [TOPIC_TOTAL_COMMITS, TOPIC_COMMITTERS, TOPIC_LANGUAGES])
        if changed.where(F.col("metric") == "commits_by_committer").limit(1).count() == 0:
            return
        last = latest_batch_before(spark, f"{out}/top5", batch_id)
        previous = (spark.createDataFrame([], TOP_SCHEMA) if last is None else
                    spark.read.schema(TOP_SCHEMA).parquet(batch_path(f"{out}/top5", last)))
        top = _next_top(changed, previous).coalesce(1).persist()
        try:
            write_batch(top, f"{out}/top5", batch_id)
            write_batch(top_committers_report(top), log_folder(out, TOPIC_TOP5), batch_id)
        finally:
            top.unpersist()
    finally:
        changed.unpersist()


def committer_entries(committers: DataFrame) -> DataFrame:
    """One (total_committers, NULL) entry per distinct committer login (NULL
    once), from a stream of logins that may repeat."""
    return (committers.select("committer_login").dropDuplicates(["committer_login"])
            .select(F.lit("total_committers").alias("metric"),
                    F.lit(None).cast("string").alias("key")))


def running_counts(first_rows: DataFrame, committers: DataFrame) -> DataFrame:
    """All committer metrics in one streaming aggregate: first-seen entries
    and deduplicated committer logins, counted per (metric, key)."""
    null = F.lit(None).cast("string")
    entries = F.array(
        F.struct(F.lit("total_commits").alias("metric"), null.alias("key")),
        F.struct(F.lit("commits_by_committer").alias("metric"),
                 F.col("committer_login").alias("key")),
        F.struct(F.lit("commits_by_first_language").alias("metric"),
                 F.col("language").alias("key")))
    first_entries = first_rows.select(F.explode(entries).alias("e")).select("e.*")
    return (first_entries.unionByName(committer_entries(committers))
            .groupBy("metric", "key").agg(F.count(F.lit(1)).alias("value")))


def running_counts_job(spark: SparkSession, tracker_out: str, out: str, checkpoint: str) -> StreamJob:
    """Total commits, total committers and first-seen commits per committer and
    per first language, with the leaderboard and the four output logs, from
    the tracker's per-batch outputs (the log is decoded once, by the tracker)."""
    rows = _folder_stream(spark, f"{tracker_out}/first", FIRST_SCHEMA)
    logins = _folder_stream(spark, f"{tracker_out}/committers", COMMITTER_SCHEMA)
    return StreamJob(running_counts(rows, logins), lambda df, b: handle_counts(df, b, out), checkpoint)


def revised_counts(deltas: DataFrame) -> DataFrame:
    return (deltas.groupBy("table_name", "day", "login", "language")
            .agg(F.sum("delta").alias("commits")))


def handle_revised(changed: DataFrame, batch_id: int, out: str, export_dir: str | None) -> None:
    """Write the changed author-metric groups and, when exporting, this
    batch's changed commits-per-author lines ({"key": login, "value": n})."""
    changed = changed.persist()
    try:
        write_batch(changed, f"{out}/revised", batch_id)
        if export_dir:
            lines = (changed.where(F.col("table_name") == "commits_by_login")
                     .select(F.col("login").alias("key"), F.col("commits").alias("value")))
            write_batch(lines, export_dir, batch_id, fmt="json")
    finally:
        changed.unpersist()


def revised_counts_job(spark: SparkSession, tracker_out: str, out: str, checkpoint: str,
                       export_dir: str | None = None) -> StreamJob:
    """The author tables, from the tracker's signed changes."""
    deltas = _folder_stream(spark, f"{tracker_out}/deltas", DELTA_SCHEMA)
    return StreamJob(revised_counts(deltas), lambda df, b: handle_revised(df, b, out, export_dir), checkpoint)


def daily_author_counts(pairs: DataFrame) -> DataFrame:
    """Distinct non-NULL logins per day; a day seen only with NULL logins is 0."""
    return (pairs.dropDuplicates(["day", "login"]).groupBy("day")
            .agg(F.count("login").alias("authors")))


def daily_authors_job(spark: SparkSession, tracker_out: str, out: str, checkpoint: str) -> StreamJob:
    """Distinct authors per day, from the tracker's versions."""
    pairs = _folder_stream(spark, f"{tracker_out}/pairs", PAIR_SCHEMA)
    return StreamJob(daily_author_counts(pairs), lambda df, b: write_batch(df, f"{out}/daily_authors", b), checkpoint)


def late_arrivals_job(spark: SparkSession, tracker_out: str, out: str, checkpoint: str) -> StreamJob:
    """First-seen commits per log day and how many were dated before it, from the tracker's first records."""
    arrivals = late_commit_arrivals(_folder_stream(spark, f"{tracker_out}/first", FIRST_SCHEMA))
    return StreamJob(arrivals, lambda df, b: write_batch(df, f"{out}/late_arrivals", b), checkpoint)
