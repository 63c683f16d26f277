"""Request files and the request log: strict JSON lines, validation, cutoffs."""

from __future__ import annotations

import datetime as dt

from commitpulse.operators import ingest as I
from commitpulse.operators import requests as RQ

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f.jsonl", i + 1, line) for i, line in enumerate(lines)],
                                 "line_id long, file_name string, line_no int, line string")


def test_strict_json_objects(spark):
    # Made-up request lines, clean and malformed, for the test.
    lines = ['{"login": "a", "interval": "3d"}', "", "   ", "nope", "{'login': 'a'}", "null",
             "[1]", "7", '"s"', '{"login": "x", "interval": "3d"', '{"login":"b"} trailing',
             '{"a":1}{"b":2}', ' \t{"login": "c", "interval": 3}\n', '{"login":"d","login":"e"}']
    df = lines_df(spark, lines)
    kept = {r.line_id: r for r in RQ.scan_account_file(df).collect()}
    rejected = {r.line_id for r in RQ.account_file_rejects(df).collect()}
    assert set(kept) == {0, 12, 13}
    assert rejected == set(range(len(lines))) - set(kept)
    assert kept[12].login == "c" and kept[12].interval is None
    assert kept[13].login == "e"


def test_valid_requests_keep_blanks_drop_empty(spark):
    df = lines_df(spark, ['{"login": " ", "interval": "1d"}', '{"login": "", "interval": "1d"}',
                          '{"login": "a"}', '{"login": "a", "interval": "2w", "x": 1}'])
    valid = RQ.valid_requests(RQ.scan_account_file(df))
    assert sorted((r.login, r.interval) for r in valid.collect()) == [(" ", "1d"), ("a", "2w")]
    published = RQ.publish_requests(valid).collect()
    assert {r.value for r in published} == {'{"login":" ","interval":"1d"}',
                                            '{"login":"a","interval":"2w"}'}


def cutoffs(spark, intervals):
    log = spark.createDataFrame(
        [(i, "k", None if v is None else '{"login": "u", "interval": ' + v + "}",
          dt.datetime(2024, 1, 1)) for i, v in enumerate(intervals)],
        "seq long, key string, value string, log_time timestamp")
    rows = RQ.request_cutoffs(RQ.decode_requests(log), AS_OF).collect()
    return {intervals[r.seq]: r.cutoff for r in rows}


def test_interval_cutoffs(spark):
    got = cutoffs(spark, ['"12h"', '"3d"', '"2w"', '"0d"', '"3m"', '"3D"', '"-1d"', '"1.5d"',
                          '"1d2h"', "3", '"3d\\n"', '"\\uff13d"', '"\\u0663d"', '" 3d"',
                          '"99999999999w"', '"3 d"', '"3d\\n\\n"'])
    assert got == {
        '"12h"': dt.datetime(2024, 1, 30, 12), '"3d"': dt.datetime(2024, 1, 28),
        '"2w"': dt.datetime(2024, 1, 17), '"0d"': dt.datetime(2024, 1, 31),
        '"3d\\n"': dt.datetime(2024, 1, 28), '"\\uff13d"': dt.datetime(2024, 1, 28),
        '"\\u0663d"': dt.datetime(2024, 1, 28),
    }


def test_request_decode_rejects_reasons(spark):
    log = spark.createDataFrame([(0, "a", None), (1, "b", "nope"), (2, "c", "[1]"),
                                 (3, "d", '{"login": "d"}')], "seq long, key string, value string")
    log = log.withColumn("log_time", log.seq.cast("timestamp"))
    reasons = {r.seq: r.reason for r in RQ.request_decode_rejects(log).collect()}
    assert reasons == {0: "empty", 1: "malformed", 2: "malformed"}
    assert [r.seq for r in RQ.decode_requests(log).collect()] == [3]


def test_repo_names_from_comments_urls(spark):
    df = spark.createDataFrame([("u1", "https://h/repos/o/r/commits/s/comments"),
                                ("u2", "https://h/repos/o"), ("u3", "x")],
                               "url string, comments_url string")
    names = {r.url: r.repo_full_name for r in I.commit_repo_names(df).collect()}
    assert names == {"u1": "o/r", "u2": "o", "u3": ""}


def test_commits_since_cutoff_is_strict_and_keeps_repeats(spark):
    cut = dt.datetime(2024, 1, 28)
    requests = spark.createDataFrame([(0, "Ann", "3d", cut), (1, "ann", "3d", cut)],
                                     "seq long, login string, interval string, cutoff timestamp")
    archive = spark.createDataFrame(
        [("u1", "s1", "https://h/repos/o/r/commits/s1/comments", "ANN", "bot", cut, cut),
         ("u2", "s2", "https://h/repos/o/r/commits/s2/comments", "ann", "bot",
          cut + dt.timedelta(seconds=1), cut),
         ("u2", "s2", "https://h/repos/o/r/commits/s2/comments", "ann", "bot",
          cut + dt.timedelta(seconds=1), cut),
         ("u3", "s3", "https://h/repos/o/r/commits/s3/comments", None, "bot",
          cut + dt.timedelta(days=1), cut)],
        "url string, sha string, comments_url string, author_login string, "
        "committer_login string, author_ts timestamp, committer_ts timestamp")
    found = I.commits_since_cutoff(requests, archive)
    assert sorted((r.request_seq, r.url) for r in found.collect()) == [
        (0, "u2"), (0, "u2"), (1, "u2"), (1, "u2")]
    repos = spark.createDataFrame([("o/x", "Go", 1, 1)],
                                  "full_name string, language string, stargazers_count int, "
                                  "forks_count int")
    enriched = I.commits_with_repository(found, repos)
    assert enriched.count() == 4 and enriched.where("language is not null").count() == 0
    value = I.publish_commits(I.commit_records(enriched)).first().value
    assert '"repository":{"full_name":"o/r","language":null' in value
