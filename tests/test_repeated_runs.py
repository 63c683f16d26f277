"""Writing jobs that run again, and logs on storage named by URI."""

from __future__ import annotations

import datetime as dt

from commitpulse.operators.approx import total_commits_approx
from commitpulse.operators.ingest import commits_since_cutoff
from commitpulse.plans.commit_metrics import export_author_counts
from commitpulse.sources import keyed_log as KL
from tests.helpers import LOG_SCHEMA, golden_rows


def test_log_folder_reads_the_same_by_path_and_uri(spark, workdir):
    path = f"{workdir}/commit_log.parquet"
    spark.createDataFrame([r for _, _, r in golden_rows()], LOG_SCHEMA).repartition(3).write.parquet(path)
    assert KL.read_log(spark, path).count() == KL.read_log(spark, f"file://{path}").count() == 12


def test_two_producers_from_the_same_log_end_keep_both_records(spark, workdir, monkeypatch):
    monkeypatch.setattr(KL, "log_high_water", lambda *_: -1)
    for key in ("a", "b"):
        KL.append_keyed_log(spark, f"{workdir}/log", spark.createDataFrame([(key, "v")], "key string, value string"), ["key"])
    assert sorted(r.key for r in KL.read_log(spark, f"{workdir}/log").collect()) == ["a", "b"]


def test_second_export_returns_the_new_counts(spark, workdir):
    rows = [r for _, _, r in golden_rows()]
    counts = []
    for run, part in enumerate((rows[:3], rows)):
        spark.createDataFrame(part, LOG_SCHEMA).write.parquet(f"{workdir}/{run}/commit_log.parquet")
        counts.append({r.login: r.commits for r in export_author_counts(spark, f"{workdir}/{run}", f"{workdir}/out").collect()})
    assert counts[0] == {"ann": 2, "bob": 1} and len(counts[1]) > 2


def test_cutoff_in_year_one_finds_all_commits(spark):
    cutoffs = spark.sql("select 1L seq, 'ann' login, timestamp'0001-01-01 00:00:00' cutoff")
    archive = spark.createDataFrame([("u", "s", "c", "Ann", "bot", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
                                    "url string, sha string, comments_url string, author_login string, "
                                    "committer_login string, author_ts timestamp, committer_ts timestamp")
    assert commits_since_cutoff(cutoffs, archive).count() == 1


def test_an_empty_key_counts_as_one_commit(spark):
    assert total_commits_approx(spark.createDataFrame([("",), ("",)], "url string")).first()[0] == 1
