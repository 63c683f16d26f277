"""The 12-record golden log: first wins, latest wins, upsert and changelog
disagree in planned ways; every metric has a hand-derived answer."""

from __future__ import annotations

import datetime as dt

import pytest

from commitpulse.operators import commits as C
from commitpulse.operators import dedup as D
from commitpulse.operators import metrics as M
from commitpulse.operators import ranking as R
from commitpulse.operators import summary as S
from tests.helpers import golden_log


@pytest.fixture(scope="module")
def log(spark):
    return golden_log(spark)


@pytest.fixture(scope="module")
def decoded(log):
    return C.decode_commits(log)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_first_wins(decoded):
    first = D.first_commit_per_url(decoded)
    assert sorted(r.seq for r in first.collect()) == [0, 1, 2, 4, 7, 8, 9, 10]


def test_distinct_committers_read_every_record(decoded):
    logins = sorted(r.committer_login for r in D.distinct_committers(decoded).collect())
    assert logins == ["ann", "bot", "cy", "eve", "fay", "gus", "zed"]


def test_latest_non_null_per_column(decoded):
    latest = {r.url: r for r in D.latest_commit_per_url(C.flat_commits(decoded)).collect()}
    assert len(latest) == 8
    assert latest["u2"].language == "Go"
    assert (latest["u4"].login, latest["u4"].language) == ("dee", "Go")
    assert latest["u6"].date.startswith("2024-01-01") and latest["u6"].day == "2024-01-03"


def test_upsert_keeps_whole_latest_record(log):
    rows = {r.url: r for r in D.upsert_commit_table(log).collect()}
    assert sorted(r.seq for r in rows.values()) == [2, 3, 5, 6, 7, 9, 10, 11]
    assert rows["u2"].repository_language is None


def test_changelog_has_every_version(decoded):
    versions = {r.seq: r for r in D.commit_changelog(C.flat_commits(decoded)).collect()}
    assert len(versions) == 12
    assert versions[5].language == "Go"


def test_committer_metrics(decoded):
    first = D.first_commit_per_url(decoded)
    assert M.total_commits(decoded).first()[0] == 8
    assert M.total_committers(decoded).first()[0] == 7
    assert as_dict(M.commits_by_committer(first), "login", "commits") == {
        "ann": 2, "bot": 2, "cy": 1, "eve": 1, "fay": 1, "gus": 1}
    assert as_dict(M.commits_by_first_language(first), "language", "commits") == {
        "Python": 3, "Go": 2, "Java": 1, "Rust": 1, None: 1}


def test_author_metrics(decoded):
    flat = C.flat_commits(decoded)
    latest = D.latest_commit_per_url(flat)
    assert as_dict(M.daily_commits(latest), "day", "commits") == {
        "2023-12-25": 1, "2024-01-01": 2, "2024-01-02": 2, "2024-01-03": 3}
    assert as_dict(M.daily_authors(D.commit_changelog(flat)), "day", "authors") == {
        "2023-12-25": 1, "2024-01-01": 2, "2024-01-02": 3, "2024-01-03": 2}
    assert as_dict(M.commits_by_author(latest), "login", "commits") == {
        "ann": 3, "bob": 2, "eve": 2, "dee": 1}
    by_day_author = {(r.day, r.login): r.commits for r in M.commits_by_day_author(latest).collect()}
    assert len(by_day_author) == 7 and by_day_author[("2024-01-03", "eve")] == 2
    assert as_dict(M.commits_by_latest_language(latest), "language", "commits") == {
        "Python": 3, "Go": 3, "Java": 1}


def test_top_five_and_report_lines(decoded):
    first = D.first_commit_per_url(decoded)
    top = R.top_committers(M.commits_by_committer(first))
    assert [(r.rank, r.login, r.commits) for r in top.orderBy("rank").collect()] == [
        (1, "ann", 2), (2, "bot", 2), (3, "cy", 1), (4, "eve", 1), (5, "fay", 1)]
    assert R.top_committers_report(top).first().value == (
        'top5_committers: "ann" (2), "bot" (2), "cy" (1), "eve" (1), "fay" (1)')
    lines = R.metric_report_lines(M.total_commits(decoded), M.total_committers(decoded),
                                  M.commits_by_first_language(first))
    assert sorted(r.value for r in lines.collect()) == sorted([
        "total_commits: 8", "total_committers: 7", '"Python": 3', '"Go": 2', '"Java": 1',
        '"Rust": 1', "null: 1"])


def test_empty_log_totals_are_zero_and_no_report(spark):
    empty = C.decode_commits(golden_log(spark).limit(0))
    assert M.total_commits(empty).first()[0] == 0
    assert M.total_committers(empty).first()[0] == 0
    top = R.top_committers(M.commits_by_committer(D.first_commit_per_url(empty)))
    assert R.top_committers_report(top).count() == 0


def test_all_metrics_match_the_single_queries(decoded):
    rows = {(r.metric, r.key1, r.key2): r.value for r in S.all_metrics(decoded).collect()}
    assert rows[("total_commits", None, None)] == 8
    assert rows[("total_committers", None, None)] == 7
    assert rows[("daily_authors", "2024-01-02", None)] == 3
    assert rows[("top_committers", "ann", "1")] == 2
    assert rows[("commits_by_first_language", None, None)] == 1


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 100])
def test_changelog_is_the_same_for_any_chunk_width(decoded, chunk):
    flat = C.flat_commits(decoded)
    expected = sorted(tuple(r) for r in D.commit_changelog(flat).collect())
    assert sorted(tuple(r) for r in D.commit_changelog(flat, chunk_seqs=chunk).collect()) == expected


def test_changelog_shuffles_only_the_columns_that_are_read(decoded):
    authors = D.commit_changelog(C.flat_commits(decoded)).select("day", "login").distinct()
    plan = authors._jdf.queryExecution().optimizedPlan().toString()
    assert "AS repository_language#" not in plan and "last(repository_language" not in plan and "last(author_date" not in plan


@pytest.mark.parametrize("chunk", [1, 2, 100])
def test_changelog_keeps_what_repeated_and_incomplete_records_leave_out(spark, chunk):
    day = dt.datetime(2024, 1, 1)
    schema = "seq long, url string, author_login string, author_date string, repository_language string, event_time timestamp"
    rows = [(0, "u1", None, None, None, day), (1, "u1", "ann", "d1", "Go", day), (1, "u1", "ann", "d1", "Go", day),
            (4, "u1", None, "d2", None, day - dt.timedelta(days=1)), (6, None, "bob", "d3", None, day), (7, "u1", "cy", None, "", day)]
    versions = D.commit_changelog(spark.createDataFrame(rows, schema), chunk_seqs=chunk)
    found = [(r.seq, r.login, r.date, r.language, r.day) for r in versions.orderBy("seq").collect()]
    assert found == [(0, None, None, None, "2024-01-01"), (1, "ann", "d1", "Go", "2024-01-01"), (1, "ann", "d1", "Go", "2024-01-01"),
                     (4, "ann", "d2", "Go", "2024-01-01"), (6, "bob", "d3", None, "2024-01-01"), (7, "cy", "d2", "", "2024-01-01")]
