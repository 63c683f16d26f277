"""Reports on repositories and authors: where commits go, how long they wait and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitpulse.functions.text import author_date_to_timestamp
from commitpulse.operators.dedup import first_record_per_url

# Delays are whole seconds, so a range of this width holds at most as many different ones.
DELAY_RANGE_SECONDS = 4096


def commits_per_repository(decoded: DataFrame) -> DataFrame:
    """First-seen commits per repository, NULL a group, with the language and stars of the newest of
    them. Columns: repo_full_name, language, stargazers_count, commits."""
    first = first_record_per_url(decoded, ["url", "seq", "repo_full_name", "language", "stargazers_count"])
    newest = F.max(F.struct("seq", "language", "stargazers_count")).alias("newest")
    return (first.groupBy("repo_full_name").agg(newest, F.count(F.lit(1)).alias("commits"))
            .select("repo_full_name", "newest.language", "newest.stargazers_count", "commits"))


def commit_delay_by_repository(decoded: DataFrame) -> DataFrame:
    """Seconds between a commit's author date and its committer date per repository, NULL a group:
    median and 90th percentile, each the smallest delay that so many commits don't exceed.

    The percentiles are exact. Counts per range of delays tell which range holds the wanted rank, and
    only that range's delays are ranked, so no task has to take all delays of a busy repository.
    Columns: repo_full_name, commits, median_seconds, p90_seconds."""
    first = first_record_per_url(decoded, ["url", "seq", "repo_full_name", "event_time", "committer_date"])
    delay = F.unix_seconds(author_date_to_timestamp(F.col("committer_date"))) - F.unix_seconds("event_time")
    # Wrapped in a struct, a NULL name joins and groups like any other.
    delays = (first.select(F.struct("repo_full_name").alias("repo"), delay.alias("delay")).where("delay IS NOT NULL")
              .groupBy("repo", "delay").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("delay") / DELAY_RANGE_SECONDS)))
    running = lambda *keys, order: F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    ranges = delays.groupBy("repo", "range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("repo", "range", "n", running("repo", order="range").alias("upto"),
                           F.sum("n").over(Window.partitionBy("repo")).alias("commits"))
    # Ranks of the two percentiles, rounded up.
    rank = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"(commits * {p} + 99) DIV 100").alias("rank")) for p in (50, 90)]))
    wanted = (ranges.select("*", rank.alias("r")).select("repo", "range", "commits", (F.col("upto") - F.col("n")).alias("before"), "upto", "r.*")
              .where("rank > before AND rank <= upto"))
    ranked = delays.withColumn("place", running("repo", "range", order="delay")).join(wanted, ["repo", "range"])
    at = lambda p: F.min(F.when((F.col("percent") == p) & (F.col("before") + F.col("place") >= F.col("rank")), F.col("delay")))
    return (ranked.groupBy("repo", "commits").agg(at(50).alias("median_seconds"), at(90).alias("p90_seconds"))
            .select("repo.repo_full_name", "commits", "median_seconds", "p90_seconds"))


def author_retention(latest: DataFrame) -> DataFrame:
    """For authors grouped by the month of their first commit (the cohort), how many had a commit in
    that and each later month. Columns: cohort, month, cohort_authors, active_authors.

    Each author becomes one row with its set of active months, which is as small as the calendar."""
    month = F.date_format("event_time", "yyyy-MM")
    authors = (latest.where("login IS NOT NULL").select("login", month.alias("month")).distinct()
               .groupBy("login").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months")))
    active = authors.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_authors"))
    cohorts = authors.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_authors"))
    return active.join(cohorts, "cohort").select("cohort", "month", "cohort_authors", "active_authors")
