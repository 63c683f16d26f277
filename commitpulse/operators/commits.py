"""Commit log records -> typed commit rows, rejects, projections and event time.

The commit log is a keyed log: ``key`` is the commit's API URL and ``value`` a
JSON commit message. Producers spell the committer field ``commiter``, some
``committer``; both are read. The record key, not the message's own url, names
the commit. Everything here is a narrow (map-only) transformation: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.functions.json import JsonDoc, with_parsed_json
from commitpulse.functions.text import author_date_to_timestamp, utc_day

DECODED_COLUMNS = [
    "seq", "log_partition", "log_time", "url", "sha", "committer_login", "author_login",
    "committer_date", "author_date", "repo_full_name", "language", "stargazers_count",
    "forks_count", "event_time",
]


def _decode_columns(doc: JsonDoc) -> list:
    committer = F.when(doc.is_object_at("$.commiter"), doc.string("$.commiter.login")) \
        .otherwise(doc.string("$.committer.login"))
    author_date = doc.string("$.author_date")
    return [
        F.col("key").alias("url"),
        doc.string("$.sha").alias("sha"),
        committer.alias("committer_login"),
        doc.string("$.author.login").alias("author_login"),
        doc.string("$.committer_date").alias("committer_date"),
        author_date.alias("author_date"),
        doc.string("$.repository.full_name").alias("repo_full_name"),
        doc.string("$.repository.language").alias("language"),
        doc.int32("$.repository.stargazers_count").alias("stargazers_count"),
        doc.int32("$.repository.forks_count").alias("forks_count"),
    ]


def decode_status(commit_log: DataFrame) -> DataFrame:
    """Every log record with its decoded fields and a status: 'ok', or the
    reject reason 'no key', 'deleted' or 'malformed'."""
    doc = JsonDoc(F.col("value"))
    status = (F.when(F.col("key").isNull(), F.lit("no key"))
              .when(F.col("value").isNull(), F.lit("deleted"))
              .when(~doc.is_object, F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return with_parsed_json(commit_log, "value").select(
        "seq", "log_partition", "log_time", "key", "value", status.alias("status"),
        *_decode_columns(doc),
        doc.string("$.url").alias("message_url"),
        doc.has("$.commiter").alias("has_commiter"),
        doc.has("$.committer").alias("has_committer"),
    )


def decode_commits(commit_log: DataFrame) -> DataFrame:
    """Typed commit rows for records with a key and a strict JSON object value.

    Wrongly typed or missing fields are NULL; event_time is the author date in
    UTC, NULL when unreadable. Redeliveries and revisions each give a row."""
    doc = JsonDoc(F.col("value"))
    decoded = with_parsed_json(commit_log.where(F.col("key").isNotNull()), "value").select(
        "seq", "log_partition", "log_time", doc.is_object.alias("_ok"), *_decode_columns(doc))
    return (decoded.where(F.col("_ok"))
            .withColumn("event_time", author_date_to_timestamp(F.col("author_date")))
            .select(*DECODED_COLUMNS))


def commit_decode_rejects(commit_log: DataFrame) -> DataFrame:
    """Records ``decode_commits`` does not keep, with the reason: 'no key',
    'deleted' (NULL value) or 'malformed'. Columns: seq, key, value, reason."""
    doc = JsonDoc(F.col("value"))
    reason = (F.when(F.col("key").isNull(), F.lit("no key"))
              .when(F.col("value").isNull(), F.lit("deleted"))
              .when(~doc.is_object, F.lit("malformed")))
    return (with_parsed_json(commit_log, "value").select("seq", "key", "value",
                                                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def commit_committers(decoded: DataFrame) -> DataFrame:
    """Each decoded record's URL and committer login. Columns: seq, url, committer_login."""
    return decoded.select("seq", "url", "committer_login")


def commit_languages(decoded: DataFrame) -> DataFrame:
    """Each decoded record's URL and repository language. Columns: seq, url, language."""
    return decoded.select("seq", "url", "language")


def commit_event_time(decoded: DataFrame) -> DataFrame:
    """Records whose author date reads as a time. Columns: seq, url, author_date, event_time."""
    return (decoded.where(F.col("event_time").isNotNull())
            .select("seq", "url", "author_date", "event_time"))


def flat_commits(decoded: DataFrame) -> DataFrame:
    """Timed records flattened for the author metrics.

    Columns: seq, author_login, url, sha, author_date, repository_language,
    repository_stargazers_count, event_time."""
    return (decoded.where(F.col("event_time").isNotNull())
            .select("seq", "author_login", "url", "sha", "author_date",
                    F.col("language").alias("repository_language"),
                    F.col("stargazers_count").alias("repository_stargazers_count"),
                    "event_time"))


def commit_days(flat: DataFrame) -> DataFrame:
    """Each timed record's UTC calendar day. Columns: seq, url, day."""
    return flat.select("seq", "url", utc_day(F.col("event_time")).alias("day"))
