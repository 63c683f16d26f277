"""Batch jobs over the commit log: decoding, deduplication and current state.

Each job takes the SparkSession and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected to the driver. Rejects are also written to a
quarantine folder, which callers can name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitpulse.operators import commits as C
from commitpulse.operators import dedup as D
from commitpulse.plans.log_jobs import stored
from commitpulse.session import prepare_session
from commitpulse.sources.tables import COMMIT_LOG, read_table, spread_scan


def commit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return spread_scan(read_table(spark, base_dir, COMMIT_LOG))


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_commits(commit_log(spark, base_dir))


def flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.flat_commits(decoded(spark, base_dir))


def first(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.first_commit_per_url(decoded(spark, base_dir))


def latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.latest_commit_per_url(flat(spark, base_dir))


def changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.commit_changelog(flat(spark, base_dir))


def decode_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed commit rows keyed by the record key."""
    return decoded(spark, base_dir)


def commit_decode_rejects(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Commit log records that cannot be decoded, written to a quarantine with the reason."""
    return stored(C.commit_decode_rejects(commit_log(spark, base_dir)), "commit_decode_rejects", quarantine_path)


def commit_committers(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.commit_committers(decoded(spark, base_dir))


def commit_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.commit_languages(decoded(spark, base_dir))


def commit_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.commit_event_time(decoded(spark, base_dir))


def flat_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return flat(spark, base_dir)


def commit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.commit_days(flat(spark, base_dir))


def first_commit_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return first(spark, base_dir)


def distinct_committers(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.distinct_committers(decoded(spark, base_dir))


def latest_commit_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest(spark, base_dir)


def upsert_commit_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.upsert_commit_table(commit_log(spark, base_dir))


def commit_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return changelog(spark, base_dir)
