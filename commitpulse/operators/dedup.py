"""Deduplication of the commit log and its current-state tables.

Two families read the same log differently:

* first wins (``first_commit_per_url``): a URL's first record by arrival
  (``seq``) is the commit; redeliveries and revisions are ignored.
* latest wins (``latest_commit_per_url``): each column keeps its latest
  non-NULL value by arrival; ``upsert_commit_table`` keeps the latest whole
  record and honours deletions; ``commit_changelog`` lists every version.

Arrival order is always ``seq``, never event time. Each table needs one
shuffle on ``url``; URLs are near-unique, so that shuffle is never skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitpulse.functions.json import JsonDoc, with_parsed_json
from commitpulse.functions.text import author_date_to_timestamp, utc_day

FIRST_COLUMNS = ["seq", "log_time", "url", "committer_login", "author_login", "author_date",
                 "language", "event_time"]
LATEST_COLUMNS = ["url", "login", "date", "language", "event_time", "day"]


def first_commit_per_url(decoded: DataFrame) -> DataFrame:
    """The smallest-seq decoded record of each URL, values unchanged.

    ``min`` over a struct led by the unique ``seq`` picks that record with a
    map-side partial aggregate, so redeliveries are dropped before the shuffle."""
    return first_record_per_url(decoded, FIRST_COLUMNS)


def first_record_per_url(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` (url and seq among them) of each URL's smallest-seq record."""
    payload = ["seq", *[c for c in columns if c not in ("url", "seq")]]
    return (decoded.groupBy("url")
            .agg(F.min(F.struct(*payload)).alias("first"))
            .select(*[F.col("url") if c == "url" else F.col("first." + c).alias(c)
                      for c in columns]))


def distinct_committers(decoded: DataFrame) -> DataFrame:
    """Every committer login seen in any record, once; NULL is one value."""
    return decoded.select("committer_login").distinct()


def _latest_non_null(column: str) -> F.Column:
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col("seq")))


def latest_commit_per_url(flat: DataFrame) -> DataFrame:
    """Current state per URL: latest non-NULL login, date and language by seq
    (each column on its own), the largest event time seen, and its UTC day."""
    return (flat.groupBy("url")
            .agg(_latest_non_null("author_login").alias("login"),
                 _latest_non_null("author_date").alias("date"),
                 _latest_non_null("repository_language").alias("language"),
                 F.max("event_time").alias("event_time"))
            .withColumn("day", utc_day(F.col("event_time")))
            .select(*LATEST_COLUMNS))


def upsert_commit_table(commit_log: DataFrame) -> DataFrame:
    """Latest whole record per URL, where NULL fields overwrite and a deletion
    (NULL value) removes the URL until it is written again.

    Candidates are deletions and timed decodable records; malformed values and
    unreadable author dates are ignored. One pass over the log."""
    doc = JsonDoc(F.col("value"))
    author_date = doc.string("$.author_date")
    deleted = F.col("value").isNull()
    candidates = with_parsed_json(commit_log.where(F.col("key").isNotNull()), "value").select(
        F.col("key").alias("url"), "seq", deleted.alias("deleted"),
        doc.is_object.alias("_ok"),
        doc.string("$.author.login").alias("author_login"),
        author_date.alias("author_date"),
        doc.string("$.repository.language").alias("repository_language"),
    ).where(F.col("deleted")
            | (F.col("_ok") & author_date_to_timestamp(F.col("author_date")).isNotNull()))
    latest = candidates.groupBy("url").agg(
        F.max(F.struct("seq", "deleted", "author_login", "author_date",
                       "repository_language")).alias("last"))
    return (latest.where(~F.col("last.deleted"))
            .select("url", "last.seq", "last.author_login", "last.author_date",
                    "last.repository_language"))


# Width of a seq chunk. A running window never holds more than one chunk of
# one URL, however many records that URL has.
CHUNK_SEQS = 1 << 20


def seq_chunk(chunk_seqs: int = CHUNK_SEQS) -> F.Column:
    return F.floor(F.col("seq") / F.lit(chunk_seqs)).cast("long")


def _running_state(df: DataFrame, window) -> list:
    return [F.last("author_login", ignorenulls=True).over(window).alias("login"),
            F.last("author_date", ignorenulls=True).over(window).alias("date"),
            F.last("repository_language", ignorenulls=True).over(window).alias("language"),
            F.max("event_time").over(window).alias("event_time")]


def commit_changelog(flat: DataFrame, chunk_seqs: int = CHUNK_SEQS) -> DataFrame:
    """Every successive version of the current-state table: for each timed
    record, the state over its URL's records up to and including it.

    A segmented scan, so that a URL with very many records is never one
    task's work: records are cut into chunks of ``chunk_seqs`` consecutive
    seqs; a running window per (url, chunk) gives each record the state
    within its chunk; each chunk's final state, carried forward over the URL's
    earlier chunks (a small window over one row per chunk), gives the state
    before the chunk; the two combine column by column (latest non-NULL wins,
    the larger event time wins)."""
    # A frame already carrying its chunks (and partitioned by them) keeps them.
    chunked = flat if "_chunk" in flat.columns else flat.withColumn("_chunk",
                                                                    seq_chunk(chunk_seqs))
    within_chunk = (Window.partitionBy("url", "_chunk").orderBy("seq")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = chunked.select("seq", "url", "_chunk", *_running_state(chunked, within_chunk))
    # Each column on its own, so that those a reader doesn't use are neither shuffled nor carried.
    ends = within.groupBy("url", "_chunk").agg(
        *[F.max_by(c, "seq").alias(c) for c in ("login", "date", "language", "event_time")])
    by_chunk = Window.partitionBy("url").orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    # Most URLs have one chunk, and nothing comes before a first chunk.
    before = ends.select(
        "url", "_chunk", F.row_number().over(by_chunk).alias("_place"),
        F.last("login", ignorenulls=True).over(earlier).alias("p_login"),
        F.last("date", ignorenulls=True).over(earlier).alias("p_date"),
        F.last("language", ignorenulls=True).over(earlier).alias("p_language"),
        F.max("event_time").over(earlier).alias("p_event_time")).where("_place > 1").drop("_place")
    joined = within.join(before, ["url", "_chunk"], "left")
    event_time = F.greatest("event_time", "p_event_time")
    return joined.select(
        "seq", "url",
        F.coalesce("login", "p_login").alias("login"),
        F.coalesce("date", "p_date").alias("date"),
        F.coalesce("language", "p_language").alias("language"),
        event_time.alias("event_time"),
        utc_day(event_time).alias("day"))


def without_repeats(commit_log: DataFrame, chunk_seqs: int = CHUNK_SEQS) -> DataFrame:
    """Log records whose value differs from that of the same key's record directly before; records
    without a key all stay. Columns and values are unchanged.

    Each record is compared with the one before it in its chunk of ``chunk_seqs`` seqs, and a chunk's
    first record with the key's last one in the chunk before, so a key with very many records is
    spread over tasks."""
    chunked = commit_log.where("key IS NOT NULL").withColumn("_chunk", seq_chunk(chunk_seqs))
    in_chunk = Window.partitionBy("key", "_chunk").orderBy("seq")
    wrapped = F.struct("value")  # tells a NULL value from no record
    compared = chunked.withColumn("_before", F.lag(wrapped).over(in_chunk))
    ends = chunked.groupBy("key", "_chunk").agg(F.max_by(wrapped, "seq").alias("_end"))
    carried = (ends.withColumn("_carried", F.lag("_end").over(Window.partitionBy("key").orderBy("_chunk")))
               .where("_carried IS NOT NULL").drop("_end"))
    before = F.coalesce("_before", "_carried")
    kept = compared.join(carried, ["key", "_chunk"], "left").where(
        before.isNull() | ~before["value"].eqNullSafe(F.col("value")))
    return kept.select(*commit_log.columns).unionByName(commit_log.where("key IS NULL"))
