"""Many metrics over one read of the log.

``shared_by_url`` decodes the log once, keeps the columns that metrics use,
hash-partitions it on (url, seq chunk) and writes it to the session's checkpoint folder
(``spark.checkpoint.dir``), which cuts the lineage: every metric then reads
that table instead of scanning and parsing the log again (the branches prune
different columns, so Spark alone would not share their exchanges). The
chunk keeps a URL with very many records from landing in one task: per-URL
aggregates combine each partition's rows first and then shuffle one partial
row per (url, partition); the changelog's running windows already sit in the
table's partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.operators import dedup as D
from commitpulse.operators import metrics as M
from commitpulse.operators import ranking as R
from commitpulse.operators import states as ST
from commitpulse.session import shared_dir



SHARED_COLUMNS = ["seq", "log_time", "url", "committer_login", "author_login", "author_date", "language",
                  "event_time"]


def _null() -> F.Column:
    return F.lit(None).cast("string")


def _has_shared_dir(spark) -> bool:
    try:
        shared_dir(spark)
    except RuntimeError:
        return False
    return bool(spark.sparkContext.getCheckpointDir())


def shared_by_url(decoded: DataFrame) -> DataFrame:
    """The decoded log partitioned by (url, seq chunk), computed once and read
    by every metric; it carries the chunk as ``_chunk``."""
    spark = decoded.sparkSession
    by_url = decoded.select(*SHARED_COLUMNS, D.seq_chunk().alias("_chunk")).repartition("url", "_chunk")
    if _has_shared_dir(spark):
        # A checkpoint records its partitioning only when planned without
        # adaptive execution, which could re-plan the final shuffle.
        adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return by_url.checkpoint(eager=True)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Without a shared folder, keep it on the executors (recomputed if lost).
    return by_url.persist(StorageLevel.MEMORY_AND_DISK)


def kept_table(df: DataFrame) -> DataFrame:
    """``df`` computed once, in the shared folder where there is one."""
    return df.checkpoint() if _has_shared_dir(df.sparkSession) else df.persist(StorageLevel.MEMORY_AND_DISK)


def committer_metric_rows(decoded: DataFrame, first: DataFrame) -> DataFrame:
    """Committer metrics as (metric, key, value): total_commits and
    total_committers (key NULL), commits_by_committer (key login) and
    commits_by_first_language (key language); NULL groups keep key NULL."""
    return (M.total_commits(decoded).select(F.lit("total_commits").alias("metric"),
                                            _null().alias("key"),
                                            F.col("total_commits").alias("value"))
            .unionByName(M.total_committers(decoded).select(
                F.lit("total_committers").alias("metric"), _null().alias("key"),
                F.col("total_committers").alias("value")))
            .unionByName(M.commits_by_committer(first).select(
                F.lit("commits_by_committer").alias("metric"), F.col("login").alias("key"),
                F.col("commits").alias("value")))
            .unionByName(M.commits_by_first_language(first).select(
                F.lit("commits_by_first_language").alias("metric"),
                F.col("language").alias("key"), F.col("commits").alias("value"))))


def flat_with_chunks(shared: DataFrame) -> DataFrame:
    """Flat commits of the shared table, keeping its chunk column."""
    return shared.where(F.col("event_time").isNotNull()).select(
        "seq", "author_login", "url", "author_date",
        F.col("language").alias("repository_language"), "event_time", "_chunk")


def author_metric_tables(latest: DataFrame, changelog: DataFrame) -> DataFrame:
    """The five author tables in one frame: (table_name, day, login, language,
    value); unused grouping columns are NULL."""
    def shaped(df: DataFrame, name: str, value: str = "commits") -> DataFrame:
        cols = {c: (F.col(c) if c in df.columns else _null()) for c in ("day", "login", "language")}
        return df.select(F.lit(name).alias("table_name"), cols["day"].alias("day"),
                         cols["login"].alias("login"), cols["language"].alias("language"),
                         F.col(value).alias("value"))

    return (shaped(M.daily_commits(latest), "daily_commits")
            .unionByName(shaped(M.daily_authors(changelog), "commiters", "authors"))
            .unionByName(shaped(M.commits_by_author(latest), "commits_by_login"))
            .unionByName(shaped(M.commits_by_day_author(latest), "commiters_by_day_login"))
            .unionByName(shaped(M.commits_by_latest_language(latest), "languages")))


def all_metrics(decoded: DataFrame) -> DataFrame:
    """Every committer and author metric as (metric, key1, key2, value), from
    one shared shuffle of the decoded log on url. The first record and the
    current state of each URL are worked out once, for all metrics that count them."""
    by_url = shared_by_url(decoded)
    states = kept_table(ST.joined_states(ST.fold_records(by_url), by_url.sparkSession.createDataFrame([], ST.STATE_SCHEMA)))
    first, latest = ST.first_seen(states), ST.current_rows(states)
    changelog = D.commit_changelog(flat_with_chunks(by_url))

    def rows(df: DataFrame, metric: str, key1, key2, value: str) -> DataFrame:
        return df.select(F.lit(metric).alias("metric"), key1.alias("key1"), key2.alias("key2"),
                         F.col(value).cast("bigint").alias("value"))

    top = R.top_committers(M.commits_by_committer(first))
    parts = [
        rows(first.agg(F.count(F.lit(1)).alias("total_commits")), "total_commits", _null(), _null(), "total_commits"),
        rows(M.total_committers(by_url), "total_committers", _null(), _null(), "total_committers"),
        rows(M.commits_by_committer(first), "commits_by_committer", F.col("login"), _null(),
             "commits"),
        rows(M.commits_by_first_language(first), "commits_by_first_language",
             F.col("language"), _null(), "commits"),
        rows(M.daily_commits(latest), "daily_commits", F.col("day"), _null(), "commits"),
        rows(M.daily_authors(changelog), "daily_authors", F.col("day"), _null(), "authors"),
        rows(M.commits_by_author(latest), "commits_by_author", F.col("login"), _null(), "commits"),
        rows(M.commits_by_day_author(latest), "commits_by_day_author", F.col("day"),
             F.col("login"), "commits"),
        rows(M.commits_by_latest_language(latest), "commits_by_latest_language",
             F.col("language"), _null(), "commits"),
        rows(top, "top_committers", F.col("login"), F.col("rank").cast("string"), "commits"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
