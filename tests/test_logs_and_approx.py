"""Keyed logs (producer, ingestion with saved positions, consumer scans) and
the approximate metrics' error bounds, on the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitpulse.plans import commit_metrics as cm
from commitpulse.plans import ingestion, log_jobs, requests
from commitpulse.sources import keyed_log as KL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_request_file_appends_valid_requests_in_file_order(spark, data_root, workdir,
                                                                   folder):
    base = f"{data_root}/{folder}"
    appended = log_jobs.publish_request_file(spark, base, f"{workdir}/log", f"{workdir}/rejects")
    rows = appended.join(requests.request_lines(spark, base), "line_id").orderBy("seq").collect()
    valid = requests.valid_requests(spark, base).count()
    assert len(rows) == valid
    order = [(r.file_name, r.line_no) for r in rows]
    assert order == sorted(order)
    assert len({r.seq for r in rows}) == len(rows)
    rejects = spark.read.parquet(f"{workdir}/rejects").count()
    assert rejects == requests.account_file_rejects(spark, base).count()


def test_expand_requests_appends_once_and_saves_position(spark, sf001, workdir):
    first = log_jobs.expand_requests_to_commits(spark, sf001, f"{workdir}/commits",
                                                f"{workdir}/state")
    expected = ingestion.publish_commits(spark, sf001)
    got = sorted((r.request_seq, r.key, r.value) for r in first.collect())
    assert len(got) == expected.count()
    assert {(r.request_seq, r.key) for r in expected.collect()} == {(a, b) for a, b, _ in got}
    assert len({r.seq for r in first.collect()}) == len(got)
    again = log_jobs.expand_requests_to_commits(spark, sf001, f"{workdir}/commits",
                                                f"{workdir}/state")
    assert again.count() == 0
    assert KL.read_log(spark, f"{workdir}/commits").count() == len(got)


def test_scan_keyed_log_from_saved_positions(spark, sf001, workdir):
    log_path = f"{sf001}/commit_log.parquet"
    positions = f"{workdir}/positions"
    everything = log_jobs.scan_and_save(spark, log_path, positions)
    total = everything.count()
    assert total == KL.read_log(spark, log_path).count()
    assert log_jobs.scan_and_save(spark, log_path, positions).count() == 0
    # An older position per partition re-reads exactly the later records.
    middle = everything.agg(F.expr("percentile_disc(0.5) within group (order by seq)")).first()[0]
    older = everything.where(F.col("seq") < middle)
    restart = f"{workdir}/restart"
    KL.save_positions(spark, older, restart)
    again = KL.scan_keyed_log(spark, log_path, restart)
    nexts = {r.log_partition: r.next_seq for r in KL.read_positions(spark, restart).collect()}
    expected = everything.where(
        F.col("log_partition").isin(list(nexts)) == F.lit(False)).count() + sum(
        everything.where((F.col("log_partition") == p) & (F.col("seq") >= s)).count()
        for p, s in nexts.items())
    assert again.count() == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_metrics_within_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact_commits = cm.total_commits(spark, base).first()[0]
    approx_commits = cm.total_commits_approx(spark, base).first()[0]
    assert abs(approx_commits - exact_commits) <= max(1, 0.02 * exact_commits)
    exact_committers = cm.total_committers(spark, base).first()[0]
    approx_committers = cm.total_committers_approx(spark, base).first()[0]
    assert abs(approx_committers - exact_committers) <= max(1, 0.02 * exact_committers)
    exact_daily = {r.day: r.authors for r in cm.daily_authors(spark, base).collect()}
    approx_daily = {r.day: r.authors for r in cm.daily_authors_approx(spark, base).collect()}
    assert set(approx_daily) == set(exact_daily)
    assert all(abs(approx_daily[d] - n) <= max(1, 0.03 * n) for d, n in exact_daily.items())
    counts = {r.login: r.commits for r in cm.commits_by_committer(spark, base).collect()}
    n = sum(counts.values())
    fifth = sorted(counts.values(), reverse=True)[:5][-1]
    top = cm.top_committers_approx(spark, base).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.commits - counts[r.login]) <= 0.001 * n
        assert counts[r.login] >= fifth - 0.002 * n
    listed = {r.login for r in top}
    assert all(login in listed for login, c in counts.items() if c > fifth + 0.002 * n)


def test_expand_requests_after_a_crash_before_the_position_save(spark, sf001, workdir,
                                                                 monkeypatch):
    original = KL.save_positions

    def crash(*args, **kwargs):
        raise RuntimeError("injected failure before the position is saved")

    monkeypatch.setattr(KL, "save_positions", crash)
    with pytest.raises(RuntimeError):
        log_jobs.expand_requests_to_commits(spark, sf001, f"{workdir}/commits", f"{workdir}/state")
    monkeypatch.setattr(KL, "save_positions", original)
    log_jobs.expand_requests_to_commits(spark, sf001, f"{workdir}/commits", f"{workdir}/state")
    appended = KL.read_log(spark, f"{workdir}/commits").count()
    assert appended == ingestion.publish_commits(spark, sf001).count()


def test_kafka_records_map_to_log_records(spark):
    # Made-up Kafka source rows for the test.
    rows = spark.createDataFrame(
        [(b"u1", b'{"a": 1}', "commits", 3, 41, dt.datetime(2024, 1, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    log = KL.from_kafka_records(rows).collect()[0]
    assert (log.seq, log.log_partition, log.key, log.value) == (41, 3, "u1", '{"a": 1}')
    assert KL.to_kafka_records(KL.from_kafka_records(rows)).columns == ["key", "value"]
