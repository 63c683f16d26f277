"""The state of each commit URL, brought forward by batches of log records.

A state has a fixed size, however often a commit is delivered: the URL's first record, the latest
non-NULL author, date and language with the seq they came from, and the largest event time.
``fold_records`` makes the states of one batch and ``joined_states`` puts the states before and after
the batch side by side; all else is read from that table. A URL's records must arrive in seq order
from batch to batch; within a batch any order will do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitpulse.functions.text import utc_day
from commitpulse.operators.commits import flat_commits
from commitpulse.operators.dedup import FIRST_COLUMNS, commit_changelog

_LATEST = {"login": "author_login", "date": "author_date", "language": "language"}
_FIRST = [c for c in FIRST_COLUMNS if c != "url"]
STATE_SCHEMA = ("url string, first struct<seq: long, log_time: timestamp, committer_login: string, author_login: string, "
                "author_date: string, language: string, event_time: timestamp>, "
                + ", ".join(f"{name} struct<seq: long, value: string>" for name in _LATEST) + ", event_time timestamp")
STATE_COLUMNS = ["first", *_LATEST, "event_time"]


def fold_records(decoded: DataFrame) -> DataFrame:
    """The state of each URL over these decoded records alone."""
    timed = F.col("event_time").isNotNull()
    latest = [F.max(F.when(timed & F.col(source).isNotNull(), F.struct("seq", F.col(source).alias("value")))).alias(name)
              for name, source in _LATEST.items()]
    return decoded.groupBy("url").agg(F.min(F.struct(*_FIRST)).alias("first"), *latest, F.max("event_time").alias("event_time"))


def joined_states(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Each URL of the batch's states with its state before (``old``, NULL for a new URL) and after
    the batch (``new``)."""
    old = known.select("url", F.struct(*STATE_COLUMNS).alias("old"))
    after = {c: F.greatest(F.col("old")[c], F.col(c)) for c in STATE_COLUMNS}
    after["first"] = F.coalesce(F.col("old.first"), F.col("first"))
    return (batch.join(old, "url", "left")
            .select("url", "old", F.struct(*[value.alias(c) for c, value in after.items()]).alias("new")))


def first_seen(joined: DataFrame) -> DataFrame:
    """First records of the URLs that the batch brought."""
    return joined.where("old IS NULL").select(*[F.col("url") if c == "url" else F.col(f"new.first.{c}") for c in FIRST_COLUMNS])


def current_rows(joined: DataFrame) -> DataFrame:
    """The current row of each URL with a readable author date."""
    return joined.where("new.event_time IS NOT NULL").select(
        "url", *[F.col(f"new.{name}.value").alias(name) for name in _LATEST], F.col("new.event_time"),
        utc_day(F.col("new.event_time")).alias("day"))


def _groups(state: str, sign: int) -> Column:
    """The author-metric groups that a state counts in, each with ``sign``."""
    day, login, language = utc_day(F.col(f"{state}.event_time")), F.col(f"{state}.login.value"), F.col(f"{state}.language.value")
    none = F.lit(None).cast("string")

    def entry(table: str, day: Column, login: Column, language: Column, counts: Column) -> Column:
        return F.when(counts & F.col(f"{state}.event_time").isNotNull(), F.struct(
            F.lit(table).alias("table_name"), day.alias("day"), login.alias("login"), language.alias("language"),
            F.lit(sign).cast("long").alias("delta")))

    return F.array_compact(F.array(
        entry("daily_commits", day, none, none, F.lit(True)),
        entry("commits_by_login", none, login, none, login.isNotNull()),
        entry("commiters_by_day_login", day, login, none, login.isNotNull()),
        entry("languages", none, none, language, language.isNotNull())))


def group_changes(joined: DataFrame) -> DataFrame:
    """-1 for the groups that a commit leaves and +1 for those it joins, summed over the batch."""
    moves = joined.select(F.explode(F.concat(_groups("old", -1), _groups("new", 1))).alias("e")).select("e.*")
    return (moves.groupBy("table_name", "day", "login", "language").agg(F.sum("delta").alias("delta")).where("delta <> 0"))


def version_authors(decoded: DataFrame, joined: DataFrame) -> DataFrame:
    """Day and author of every version that the batch's records made, each pair once.

    The versions run on from the URL's state before the batch."""
    versions = commit_changelog(flat_commits(decoded)).select("url", "login", "event_time")
    before = joined.where("old.event_time IS NOT NULL").select(
        "url", F.col("old.login.value").alias("old_login"), F.col("old.event_time").alias("old_time"))
    return (versions.join(before, "url", "left")
            .select(utc_day(F.greatest("event_time", "old_time")).alias("day"), F.coalesce("login", "old_login").alias("login"))
            .distinct())
