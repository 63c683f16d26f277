"""Encoders round-trip through the decoders; replay by log position."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commitpulse.operators import commits as C
from commitpulse.operators import requests as RQ
from commitpulse.plans import commit_metrics as cm
from commitpulse.plans import ingestion, requests
from tests.helpers import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_requests_decode_back(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    published = requests.publish_requests(spark, base)
    as_log = published.select(F.col("line_id").alias("seq"), "key", "value",
                              F.current_timestamp().alias("log_time"))
    decoded = RQ.decode_requests(as_log).select("seq", "login", "interval")
    valid = requests.valid_requests(spark, base).select(F.col("line_id").alias("seq"),
                                                       "login", "interval")
    assert rows_of_spark(decoded) == rows_of_spark(valid)
    assert published.where(F.col("key") != F.get_json_object("value", "$.login")).count() == 0
    assert published.where(~F.col("value").startswith('{"login":')).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_commits_decode_back(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    records = ingestion.commit_records(spark, base)
    published = ingestion.publish_commits(spark, base)
    as_log = published.select(
        F.monotonically_increasing_id().alias("seq"), F.lit(0).alias("log_partition"), "key",
        "value", F.current_timestamp().alias("log_time"))
    decoded = C.decode_commits(as_log).select(
        "url", "sha", "committer_login", "author_login", "committer_date", "author_date",
        "repo_full_name", "language", "stargazers_count", "forks_count")
    flat_records = records.select(
        "url", "sha", F.col("commiter.login").alias("committer_login"),
        F.col("author.login").alias("author_login"), "committer_date", "author_date",
        F.col("repository.full_name").alias("repo_full_name"), "repository.language",
        "repository.stargazers_count", "repository.forks_count")
    assert rows_of_spark(decoded) == rows_of_spark(flat_records)
    # NULLs are written as JSON null, never left out.
    missing = published.where(~F.col("value").contains('"language":'))
    assert missing.count() == 0


def test_metrics_as_of_seq_edges(spark, sf001):
    before = {(r.metric, r.key): r.value for r in cm.metrics_as_of_seq(spark, sf001, -1).collect()}
    assert before == {("total_commits", None): 0, ("total_committers", None): 0}
    everything = rows_of_spark(cm.metrics_as_of_seq(spark, sf001, 10 ** 12))
    assert everything == rows_of_spark(cm.metrics_as_of_seq(spark, sf001))
