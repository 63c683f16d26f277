"""Commit metrics over the two deduplicated views of the log.

Committer metrics read first-wins rows (``first_commit_per_url``) and keep
NULL as a group; author metrics read the current state
(``latest_commit_per_url``) or its changelog and leave NULL groups out.

Every metric is a grouped count. Spark aggregates map-side before shuffling,
so a hot group (a bot committing a large share of all commits, a busy day)
reaches the shuffle as one partial count per task, never as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count(df: DataFrame, keys: list[str], renames: dict[str, str] | None = None,
           value: str = "commits") -> DataFrame:
    renames = renames or {}
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(value))
    return out.select(*[F.col(k).alias(renames.get(k, k)) for k in keys], value)


def total_commits(decoded: DataFrame) -> DataFrame:
    """Number of distinct commit URLs (0 on an empty log). Column: total_commits."""
    return (decoded.select("url").distinct()
            .agg(F.count(F.lit(1)).alias("total_commits")))


def total_committers(decoded: DataFrame) -> DataFrame:
    """Number of distinct committer logins over every record, NULL counted once.
    Column: total_committers."""
    return (decoded.select("committer_login").distinct()
            .agg(F.count(F.lit(1)).alias("total_committers")))


def commits_by_committer(first: DataFrame) -> DataFrame:
    """First-seen commits per committer login, NULL a group. Columns: login, commits."""
    return _count(first, ["committer_login"], {"committer_login": "login"})


def commits_by_first_language(first: DataFrame) -> DataFrame:
    """First-seen commits per language, NULL a group. Columns: language, commits."""
    return _count(first, ["language"])


def daily_commits(latest: DataFrame) -> DataFrame:
    """Current commits per day of their latest event time. Columns: day, commits."""
    return _count(latest, ["day"])


def daily_authors(changelog: DataFrame) -> DataFrame:
    """Exact distinct non-NULL author logins per day over every version.

    (day, login) pairs are deduplicated first (partially, map-side), then
    counted per day. Columns: day, authors."""
    pairs = changelog.select("day", "login").distinct()
    return pairs.groupBy("day").agg(F.count("login").alias("authors"))


def commits_by_author(latest: DataFrame) -> DataFrame:
    """Current commits per author login; URLs without an author left out.
    Columns: login, commits."""
    return _count(latest.where(F.col("login").isNotNull()), ["login"])


def commits_by_day_author(latest: DataFrame) -> DataFrame:
    """Current commits per (day, author login). Columns: day, login, commits."""
    return _count(latest.where(F.col("login").isNotNull()), ["day", "login"])


def commits_by_latest_language(latest: DataFrame) -> DataFrame:
    """Current commits per known language. Columns: language, commits."""
    return _count(latest.where(F.col("language").isNotNull()), ["language"])


def daily_commits_by_language(latest: DataFrame) -> DataFrame:
    """Current commits per (day, known language). Columns: day, language, commits."""
    return _count(latest.where(F.col("language").isNotNull()), ["day", "language"])


def language_count_comparison(by_first_language: DataFrame,
                              by_latest_language: DataFrame) -> DataFrame:
    """First-seen and current commits per language side by side, 0 where a
    table has no row. Columns: language, first_commits, latest_commits."""
    zero = F.lit(0).cast("bigint")
    both = (by_first_language.select("language", F.col("commits").alias("first_commits"),
                                     zero.alias("latest_commits"))
            .unionByName(by_latest_language.select("language", zero.alias("first_commits"),
                                                   F.col("commits").alias("latest_commits"))))
    return both.groupBy("language").agg(F.sum("first_commits").alias("first_commits"),
                                        F.sum("latest_commits").alias("latest_commits"))
