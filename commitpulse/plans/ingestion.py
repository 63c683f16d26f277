"""Batch ingestion jobs: requests -> found commits -> enriched commit messages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from commitpulse.functions.intervals import DEFAULT_AS_OF
from commitpulse.operators import ingest as I
from commitpulse.operators import forks
from commitpulse.plans.requests import request_cutoffs
from commitpulse.session import prepare_session
from commitpulse.sources.tables import COMMIT_ARCHIVE, REPOSITORIES, read_table


def archive(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, COMMIT_ARCHIVE)


def repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, REPOSITORIES)


def commit_repo_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.commit_repo_names(archive(spark, base_dir))


def commits_since_cutoff(spark: SparkSession, base_dir: str,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return I.commits_since_cutoff(request_cutoffs(spark, base_dir, as_of),
                                  archive(spark, base_dir))


def commits_with_repository(spark: SparkSession, base_dir: str,
                            as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return I.commits_with_repository(commits_since_cutoff(spark, base_dir, as_of),
                                     repositories(spark, base_dir))


def commit_records(spark: SparkSession, base_dir: str,
                   as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return I.commit_records(commits_with_repository(spark, base_dir, as_of))


def publish_commits(spark: SparkSession, base_dir: str,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return I.publish_commits(commit_records(spark, base_dir, as_of))


def commits_per_request(spark: SparkSession, base_dir: str,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    cutoffs = request_cutoffs(spark, base_dir, as_of)
    return I.commits_per_request(cutoffs, I.commits_since_cutoff(cutoffs, archive(spark, base_dir)))


def commits_missing_repository(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.commits_missing_repository(archive(spark, base_dir), repositories(spark, base_dir))


def requested_accounts_top_committers(spark: SparkSession, base_dir: str,
                                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return I.requested_accounts_top_committers(request_cutoffs(spark, base_dir, as_of), archive(spark, base_dir))


def request_overlap_report(spark: SparkSession, base_dir: str,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return I.request_overlap_report(request_cutoffs(spark, base_dir, as_of), archive(spark, base_dir))


def fork_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return forks.fork_families(archive(spark, base_dir))
