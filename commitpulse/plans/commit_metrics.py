"""Batch metric jobs: committer metrics (first wins), author metrics (latest
wins), reports, comparisons, approximations and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.operators import accounts
from commitpulse.operators import activity as A
from commitpulse.operators import approx as X
from commitpulse.operators import commits as C
from commitpulse.operators import dedup as D
from commitpulse.operators import metrics as M
from commitpulse.operators import quality as Q
from commitpulse.operators import ranking as R
from commitpulse.operators import summary as S
from commitpulse.plans.commit_tables import changelog, commit_log, decoded, first, latest
from commitpulse.plans.log_jobs import new_workdir, stored, write_metric_tables
from commitpulse.sources.files import list_versions, write_once


def total_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.total_commits(decoded(spark, base_dir))


def total_committers(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.total_committers(decoded(spark, base_dir))


def commits_by_committer(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.commits_by_committer(first(spark, base_dir))


def commits_by_first_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.commits_by_first_language(first(spark, base_dir))


def top_committers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five committers with the most first-seen commits."""
    return R.top_committers(commits_by_committer(spark, base_dir))


def top_committers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_committers_report(top_committers(spark, base_dir))


def metric_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three counting jobs' report lines from one decode of the log."""
    shared = S.shared_by_url(decoded(spark, base_dir))
    return R.metric_report_lines(M.total_commits(shared), M.total_committers(shared),
                                 M.commits_by_first_language(D.first_commit_per_url(shared)))


def daily_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_commits(latest(spark, base_dir))


def daily_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_authors(changelog(spark, base_dir))


def commits_by_author(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.commits_by_author(latest(spark, base_dir))


def commits_by_day_author(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.commits_by_day_author(latest(spark, base_dir))


def commits_by_latest_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.commits_by_latest_language(latest(spark, base_dir))


def daily_commits_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_commits_by_language(latest(spark, base_dir))


def language_count_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-seen and current counts per language from one decode of the log."""
    shared = S.shared_by_url(decoded(spark, base_dir))
    return M.language_count_comparison(
        M.commits_by_first_language(D.first_commit_per_url(shared)),
        M.commits_by_latest_language(D.latest_commit_per_url(S.flat_with_chunks(shared))))


def first_latest_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """First record vs current state per URL, from one decode of the log."""
    shared = S.shared_by_url(decoded(spark, base_dir))
    return Q.first_latest_differences(D.first_commit_per_url(shared),
                                      D.latest_commit_per_url(S.flat_with_chunks(shared)))


def late_commit_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.late_commit_arrivals(first(spark, base_dir))


def commits_per_repository(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.commits_per_repository(decoded(spark, base_dir))


def commit_delay_by_repository(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.commit_delay_by_repository(decoded(spark, base_dir))


def author_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.author_retention(latest(spark, base_dir))


def account_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.account_profiles(latest(spark, base_dir))


def repository_core_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.repository_core_authors(latest(spark, base_dir))


def rolling_active_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.rolling_active_authors(latest(spark, base_dir))


def commit_log_validation(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Counts of each kind of defect in the log, written as a report."""
    return stored(Q.commit_log_validation(commit_log(spark, base_dir)), "commit_log_validation", report_path)


def redelivered_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redelivery and revision per URL, from one pass over the log that keeps
    each decodable record's message text."""
    status = C.decode_status(commit_log(spark, base_dir))
    with_value = (status.where(F.col("status") == "ok")
                  .select(F.col("key").alias("url"), "seq", "value"))
    return Q.redelivered_commits(with_value)


def total_commits_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.total_commits_approx(decoded(spark, base_dir))


def total_committers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.total_committers_approx(decoded(spark, base_dir))


def daily_authors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.daily_authors_approx(changelog(spark, base_dir))


def top_committers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.top_committers_approx(first(spark, base_dir))


def all_commit_metrics(spark: SparkSession, base_dir: str, tables_path: str | None = None) -> DataFrame:
    """Every committer and author metric from one read of the log, written as one table per metric
    (folders ``metric=<name>``) and read back."""
    return write_metric_tables(S.all_metrics(decoded(spark, base_dir)), "metric",
                               tables_path or new_workdir(spark, "all_commit_metrics"))


def author_metrics_app(spark: SparkSession, base_dir: str, tables_path: str | None = None) -> DataFrame:
    """The five author tables (daily commits, daily authors, by login, by day
    and login, by language) over one latest-per-URL table, which is worked out once. Each is written
    as a table of its own (folders ``table_name=<name>``) and read back."""
    flat_rows = S.flat_with_chunks(S.shared_by_url(decoded(spark, base_dir)))
    tables = S.author_metric_tables(S.kept_table(D.latest_commit_per_url(flat_rows)), D.commit_changelog(flat_rows))
    return write_metric_tables(tables, "table_name", tables_path or new_workdir(spark, "author_metrics_app"))


def metrics_as_of_seq(spark: SparkSession, base_dir: str, upto_seq: int | None = None) -> DataFrame:
    """Committer metrics as they stood once the log reached ``upto_seq``
    (the whole log when None): the filter reaches the Parquet scan."""
    log = commit_log(spark, base_dir)
    if upto_seq is not None:
        log = log.where(F.col("seq") <= F.lit(int(upto_seq)))
    dec = S.shared_by_url(C.decode_commits(log))
    return S.committer_metric_rows(dec, D.first_commit_per_url(dec))


def export_author_counts(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Export commits-per-author lines ``{"key": login, "value": commits}`` to
    ``out_dir``: every author that any version ever named, with its current
    count (0 once no URL names it any more). Returns the export read back,
    latest line per login."""
    by_url = S.shared_by_url(decoded(spark, base_dir))
    flat_rows = S.flat_with_chunks(by_url)
    counts = M.commits_by_author(D.latest_commit_per_url(flat_rows))
    authors = (D.commit_changelog(flat_rows).where(F.col("login").isNotNull())
               .select("login").distinct())
    lines = (authors.join(counts, "login", "left")
             .select(F.col("login").alias("key"),
                     F.coalesce(F.col("commits"), F.lit(0).cast("bigint")).alias("value")))
    batches = list_versions(spark, out_dir, "batch_id")
    write_once(lines, f"{out_dir}/batch_id={batches[-1] + 1 if batches else 0}", fmt="json")
    return read_exported_counts(spark, out_dir)


def read_exported_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Exported author lines read back: the latest line (largest batch) per login."""
    exported = spark.read.schema("key string, value long, batch_id long").json(out_dir)
    return (exported.groupBy("key").agg(F.max_by("value", "batch_id").alias("commits"))
            .select(F.col("key").alias("login"), "commits"))


def export_author_counts_in_workdir(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_author_counts(spark, base_dir, new_workdir(spark, "export_author_counts"))
