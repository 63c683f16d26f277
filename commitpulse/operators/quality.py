"""Data-quality reports on the commit log: defects, redeliveries, late data and
how the first-wins and latest-wins views disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.functions.text import author_date_to_timestamp, utc_day
from commitpulse.operators.commits import decode_status

VALIDATION_CHECKS = [
    "records", "no_key", "deleted", "malformed", "decoded", "url_differs_from_key",
    "both_spellings", "only_committer_spelling", "unreadable_author_date", "null_author",
    "null_language", "redelivered",
]


def commit_log_validation(commit_log: DataFrame) -> DataFrame:
    """Counts of each kind of defect; always all twelve checks.

    Every check depends only on a record's key and value, so records are first
    counted per (key, SHA-256 digest of the value): map-side partial counts,
    one shuffle of a key and 32 bytes per group. Within a group all records
    share their status, and all but the first of a decodable group repeat an
    earlier record ('redelivered'). One parse, one shuffle, then a global sum.
    Columns: check, count."""
    s = decode_status(commit_log).withColumn(
        "event_time_missing", author_date_to_timestamp(F.col("author_date")).isNull())
    ok = F.col("status") == "ok"

    def n(cond) -> F.Column:
        return F.count(F.when(cond, True))

    checks = {
        "no_key": F.col("status") == "no key",
        "deleted": F.col("status") == "deleted",
        "malformed": F.col("status") == "malformed",
        "decoded": ok,
        "url_differs_from_key": ok & (F.col("message_url").isNull()
                                      | (F.col("message_url") != F.col("key"))),
        "both_spellings": ok & F.col("has_commiter") & F.col("has_committer"),
        "only_committer_spelling": ok & F.col("has_committer") & ~F.col("has_commiter"),
        "unreadable_author_date": ok & F.col("event_time_missing"),
        "null_author": ok & F.col("author_login").isNull(),
        "null_language": ok & F.col("language").isNull(),
    }
    groups = (s.groupBy("key", F.sha2("value", 256).alias("_digest"))
              .agg(F.count(F.lit(1)).alias("records"),
                   *[n(cond).alias(name) for name, cond in checks.items()]))
    totals = groups.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["records", *checks]],
        F.coalesce(F.sum(F.when(F.col("decoded") > 0, F.col("decoded") - 1)), F.lit(0))
        .cast("bigint").alias("redelivered"))
    stack = ", ".join(f"'{c}', `{c}`" for c in VALIDATION_CHECKS)
    return totals.select(F.expr(f"stack({len(VALIDATION_CHECKS)}, {stack}) as (check, count)"))


def redelivered_commits(decoded_with_value: DataFrame) -> DataFrame:
    """Per URL that arrived more than once: deliveries, distinct message texts
    (versions, compared through their SHA-256 digest), first and last seq.
    Input: decoded rows carrying their ``value`` text.
    Columns: url, deliveries, versions, first_seq, last_seq."""
    per_value = (decoded_with_value.groupBy("url", F.sha2("value", 256).alias("_digest"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"),
                      F.max("seq").alias("hi")))
    per_url = per_value.groupBy("url").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_seq"), F.max("hi").alias("last_seq"))
    return per_url.where(F.col("deliveries") > 1)


def first_latest_differences(first: DataFrame, latest: DataFrame) -> DataFrame:
    """URLs whose first record and current state disagree on author or
    language (NULL equals NULL). Columns: url, first_author, latest_author,
    first_language, latest_language."""
    f = first.select("url", F.col("author_login").alias("first_author"),
                     F.col("language").alias("first_language"))
    l_ = latest.select("url", F.col("login").alias("latest_author"),
                       F.col("language").alias("latest_language"))
    joined = f.join(l_, "url")
    differs = (~F.col("first_author").eqNullSafe(F.col("latest_author"))
               | ~F.col("first_language").eqNullSafe(F.col("latest_language")))
    return joined.where(differs).select("url", "first_author", "latest_author",
                                        "first_language", "latest_language")


def late_commit_arrivals(first: DataFrame) -> DataFrame:
    """Per UTC log day: first-seen commits, how many were dated before that
    day, and the oldest event day among them. Columns: log_day, commits,
    late_commits, oldest_event_day."""
    timed = (first.where(F.col("event_time").isNotNull())
             .select(utc_day(F.col("log_time")).alias("log_day"),
                     utc_day(F.col("event_time")).alias("event_day")))
    return timed.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count(F.when(F.col("event_day") < F.col("log_day"), True)).alias("late_commits"),
        F.min("event_day").alias("oldest_event_day"))
