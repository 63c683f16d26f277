"""Batch jobs over request files and the request log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from commitpulse.functions.intervals import DEFAULT_AS_OF
from commitpulse.operators import requests as RQ
from commitpulse.plans.log_jobs import stored
from commitpulse.session import prepare_session
from commitpulse.sources.tables import REQUEST_LINES, REQUEST_LOG, read_table


def request_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, REQUEST_LINES)


def request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, REQUEST_LOG)


def scan_account_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return RQ.scan_account_file(request_lines(spark, base_dir))


def account_file_rejects(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Request file lines that cannot be read, written to a quarantine."""
    return stored(RQ.account_file_rejects(request_lines(spark, base_dir)), "account_file_rejects", quarantine_path)


def valid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return RQ.valid_requests(scan_account_file(spark, base_dir))


def publish_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return RQ.publish_requests(valid_requests(spark, base_dir))


def request_file_summary(spark: SparkSession, base_dir: str,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return RQ.request_file_summary(request_lines(spark, base_dir), as_of)


def decode_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return RQ.decode_requests(request_log(spark, base_dir))


def request_decode_rejects(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Request log records that cannot be decoded, written to a quarantine with the reason."""
    return stored(RQ.request_decode_rejects(request_log(spark, base_dir)), "request_decode_rejects", quarantine_path)


def request_cutoffs(spark: SparkSession, base_dir: str,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return RQ.request_cutoffs(decode_requests(spark, base_dir), as_of)
