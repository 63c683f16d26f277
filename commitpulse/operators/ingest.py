"""Ingestion: requests + commit archive + repositories -> commit messages.

For every valid request, find the archived commits of that author dated after
the request's cutoff, attach the repository's metadata and shape each commit
into the nested JSON message the metric jobs consume. The commit search and
the repository lookup are joins here, planned and shuffled by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitpulse.functions.text import repo_full_name_from_comments_url, utc_iso_seconds
from commitpulse.operators.commits import decode_status
from commitpulse.operators.metrics import commits_by_committer
from commitpulse.operators.ranking import top_committers
from commitpulse.session import shared_dir
from commitpulse.sources import keyed_log as KL

ARCHIVE_COLUMNS = ["url", "sha", "comments_url", "author_login", "committer_login",
                   "author_ts", "committer_ts"]
FOUND_COLUMNS = ["request_seq", "login", "cutoff"] + ARCHIVE_COLUMNS
ENRICHED_COLUMNS = FOUND_COLUMNS + ["repo_full_name", "language", "stargazers_count",
                                    "forks_count"]

REQUEST_BLOCK = 1024
SHARED_REQUESTS = 1 << 23  # 8 bytes each in every task

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c) -> F.Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(c, _UPPER, _LOWER)


def commit_repo_names(archive: DataFrame) -> DataFrame:
    """Each archive row's ``owner/name`` from its comments URL.
    Columns: url, comments_url, repo_full_name."""
    return archive.select("url", "comments_url",
                          repo_full_name_from_comments_url(F.col("comments_url"))
                          .alias("repo_full_name"))


def commits_since_cutoff(cutoffs: DataFrame, archive: DataFrame) -> DataFrame:
    """Every (request, archive row) pair where the archive author equals the
    requested login ignoring ASCII case and the author date is strictly after
    the request's cutoff. Overlapping requests and repeated archive rows each
    give their own row.

    The archive is first narrowed to dates after the earliest cutoff (a
    literal, so it reaches the Parquet scan as a pushed filter). Spark picks the
    join by the sides' sizes in bytes: it broadcasts small requests; otherwise
    both sides shuffle on the lower-cased login and adaptive execution splits
    a hot author's partition."""
    requests = cutoffs.select(F.col("seq").alias("request_seq"), "login", "cutoff",
                              ascii_lower(F.col("login")).alias("_login_key"))
    # A number, since year 1 is no Python datetime in every time zone.
    earliest = cutoffs.agg(F.min(F.unix_micros("cutoff"))).first()[0]
    commits = archive.where(F.col("author_login").isNotNull())
    if earliest is None:
        commits = commits.where(F.lit(False))
    else:
        commits = commits.where(F.col("author_ts") > F.timestamp_micros(F.lit(earliest)))
    commits = commits.select(*ARCHIVE_COLUMNS,
                             ascii_lower(F.col("author_login")).alias("_author_key"))
    joined = commits.join(
        requests,
        (F.col("_author_key") == F.col("_login_key")) & (F.col("author_ts") > F.col("cutoff")))
    return joined.select(*FOUND_COLUMNS)


def commits_with_repository(found: DataFrame, repositories: DataFrame) -> DataFrame:
    """Found commits with their repository's language, stars and forks, looked
    up by the exact ``owner/name`` derived from the comments URL. Commits of
    unknown repositories keep NULLs; no row is dropped or repeated (full_name
    is unique in the repository table)."""
    named = found.withColumn("repo_full_name",
                             repo_full_name_from_comments_url(F.col("comments_url")))
    repos = repositories.select(F.col("full_name").alias("_repo_name"), "language",
                                "stargazers_count", "forks_count")
    joined = named.join(repos, F.col("repo_full_name") == F.col("_repo_name"), "left")
    return joined.select(*ENRICHED_COLUMNS)


def commit_records(enriched: DataFrame, *carried: str) -> DataFrame:
    """Enriched commits shaped as the nested commit message.

    Columns: request_seq, commiter, author, url, sha, committer_date,
    author_date, repository, and those named in ``carried`` as they are."""
    return enriched.select(
        "request_seq",
        F.struct(F.col("committer_login").alias("login")).alias("commiter"),
        F.struct(F.col("author_login").alias("login")).alias("author"),
        "url", "sha",
        utc_iso_seconds(F.col("committer_ts")).alias("committer_date"),
        utc_iso_seconds(F.col("author_ts")).alias("author_date"),
        F.struct(F.col("repo_full_name").alias("full_name"), "language", "stargazers_count",
                 "forks_count").alias("repository"),
        *carried,
    )


MESSAGE_FIELDS = ["commiter", "author", "url", "sha", "committer_date", "author_date",
                  "repository"]


def commit_message(records: DataFrame) -> F.Column:
    """JSON text of the commit message with every field, NULLs written as null."""
    return F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})


def publish_commits(records: DataFrame, *carried: str) -> DataFrame:
    """Commit records as keyed messages: key = url, value = the JSON message.
    Columns: request_seq, key, value, and those named in ``carried``."""
    return records.select("request_seq", F.col("url").alias("key"),
                          commit_message(records).alias("value"), *carried)


def requested_messages(cutoffs: DataFrame, archive: DataFrame, repositories: DataFrame) -> DataFrame:
    """The keyed message of every archive row that a request finds, and how many requests find it.

    Many requests may ask for one busy account. Each of its commits is therefore looked up, enriched
    and encoded once, for the request that reaches back furthest.
    Columns: key, value, login (ASCII letters in lower case), copies."""
    found = commits_since_cutoff(earliest_requests(cutoffs), archive)
    records = commit_records(commits_with_repository(found, repositories), "login", "author_ts")
    messages = publish_commits(records, "login", "author_ts").drop("request_seq")
    # Between two cutoffs of a login, every commit is found by the same requests.
    by_cutoff = Window.partitionBy("login").orderBy("after")
    spans = (cutoffs.groupBy(ascii_lower(F.col("login")).alias("login"), F.col("cutoff").alias("after")).agg(F.count(F.lit(1)).alias("requests"))
             .select(F.col("login").alias("_login_key"), "after", F.lead("after").over(by_cutoff).alias("until"),
                     F.sum("requests").over(by_cutoff).alias("copies")))
    in_span = (F.col("author_ts") > F.col("after")) & (F.col("until").isNull() | (F.col("author_ts") <= F.col("until")))
    return messages.join(spans, (F.col("login") == F.col("_login_key")) & in_span).select("key", "value", "login", "copies")


def requests_by_cutoff(cutoffs: DataFrame) -> DataFrame:
    """The seqs of each login's requests from the earliest cutoff on, in blocks of ``REQUEST_BLOCK``.
    Columns: _login_key, _block (from 0), _requests."""
    place = F.row_number().over(Window.partitionBy("_login_key").orderBy("cutoff", "seq")) - 1
    placed = (cutoffs.select(ascii_lower(F.col("login")).alias("_login_key"), "cutoff", "seq").withColumn("place", place)
              .withColumn("_block", F.floor(F.col("place") / REQUEST_BLOCK)))
    block = F.sort_array(F.collect_list(F.struct("place", "seq")))
    return placed.groupBy("_login_key", "_block").agg(block.alias("block")).select("_login_key", "_block", F.col("block.seq").alias("_requests"))


def copies_for_requests(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Each of ``messages`` once for every request that finds it, with its ``request_seq`` and a seq of its own.

    A commit is found by the requests with the earliest cutoffs, so their number tells which they are."""
    each = messages.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    joined = each.join(requests, (F.col("login") == F.col("_login_key")) & (F.floor(F.col("_copy") / REQUEST_BLOCK) == F.col("_block")))
    return (joined.withColumn("request_seq", F.get("_requests", (F.col("_copy") % REQUEST_BLOCK).cast("int")))
            .withColumn("seq", F.col("seq") + F.col("_copy")).drop("login", "copies", "_copy", *requests.columns))


def append_requested_messages(cutoffs: DataFrame, archive: DataFrame, repositories: DataFrame, log_path: str, segment: str) -> DataFrame:
    """Log a message for every (request, archive row) pair of ``commits_since_cutoff``.

    These can be far more than the commits found. Commits alone are shuffled, sorted and numbered; their
    messages are made where they are written, one after another. Only with more than ``SHARED_REQUESTS``
    requests, too many to go to every task, the messages are shuffled too.
    Returns the appended records with their ``request_seq``."""
    shared_dir(cutoffs.sparkSession)
    cutoffs = cutoffs.select("seq", "login", "cutoff").checkpoint()
    requests, in_place = requests_by_cutoff(cutoffs), cutoffs.count() <= SHARED_REQUESTS
    if in_place:
        requests = F.broadcast(requests)
    return KL.append_keyed_log(cutoffs.sparkSession, log_path, requested_messages(cutoffs, archive, repositories), ["key", "value"],
                               segment=segment, copies=KL.Copies(lambda messages: copies_for_requests(messages, requests), in_place))


def one_of_each_message(commit_log: DataFrame) -> DataFrame:
    """The first record of each message of each append, for logs that ``append_requested_messages`` wrote.

    There the equal messages of an append follow each other, so every metric is the same without the others.
    They are dropped as they are read, before anything is shuffled or decoded."""
    return (commit_log.groupBy("log_partition", "key", "value", "log_time").agg(F.min("seq").alias("seq"))
            .select(*KL.LOG_COLUMNS))


def commits_per_request(cutoffs: DataFrame, found: DataFrame) -> DataFrame:
    """How many commits each valid request found, 0 for none.
    Columns: request_seq, login, interval, cutoff, commits."""
    counts = found.groupBy("request_seq").agg(F.count(F.lit(1)).alias("commits"))
    return (cutoffs.select(F.col("seq").alias("request_seq"), "login", "interval", "cutoff")
            .join(counts, "request_seq", "left")
            .select("request_seq", "login", "interval", "cutoff",
                    F.coalesce(F.col("commits"), F.lit(0).cast("bigint")).alias("commits")))


def commits_missing_repository(archive: DataFrame, repositories: DataFrame) -> DataFrame:
    """Repository names archived commits point to that the repository table
    lacks, with their number of distinct commit URLs.
    Columns: repo_full_name, commits."""
    names = commit_repo_names(archive).select("repo_full_name", "url")
    missing = names.join(repositories.select(F.col("full_name").alias("repo_full_name")),
                         "repo_full_name", "left_anti")
    return (missing.distinct().groupBy("repo_full_name")
            .agg(F.count(F.lit(1)).alias("commits")))


def earliest_requests(cutoffs: DataFrame) -> DataFrame:
    """One request per login (ASCII case ignored), the one that reaches back furthest. It finds all that
    the login's other requests find. Columns: seq, login, cutoff."""
    return (cutoffs.groupBy(ascii_lower(F.col("login")).alias("login"))
            .agg(F.min(F.struct("cutoff", "seq")).alias("first")).select(F.col("first.seq"), "login", "first.cutoff"))


def missing_commits(found: DataFrame, commit_log: DataFrame) -> DataFrame:
    """One row of ``found`` for each url that the log doesn't hold.

    The log holds a url that has a readable message or was deleted; one with broken messages only is
    missing. Only records of found urls are decoded."""
    urls = found.select(F.col("url").alias("key")).distinct()
    held = decode_status(commit_log.join(urls, "key", "left_semi")).where("status IN ('ok', 'deleted')")
    return found.join(held.select(F.col("key").alias("url")).distinct(), "url", "left_anti").dropDuplicates(["url"]).select(*found.columns)


def requested_accounts_top_committers(cutoffs: DataFrame, archive: DataFrame) -> DataFrame:
    """Top five committers over the distinct commits found for the requests, each looked up once.
    Columns: rank, login, commits."""
    commits = commits_since_cutoff(earliest_requests(cutoffs), archive).select("url", "committer_login").distinct()
    return top_committers(commits_by_committer(commits))


def request_overlap_report(cutoffs: DataFrame, archive: DataFrame) -> DataFrame:
    """Per requested login, how much its requests overlap and how many messages that repeats.

    A commit is found by every request whose cutoff lies before it. Those are counted by a running
    total of the cutoffs along the login's time line, so a login costs the sum of its requests and
    commits, not their product. The totals run within a day and from day to day, which spreads a busy
    login over tasks. Columns: login (ASCII letters in lower case), overlapping_requests, messages,
    repeated_messages."""
    zero = F.lit(0).cast("long")
    requests = (cutoffs.groupBy(ascii_lower(F.col("login")).alias("login"), F.col("cutoff").alias("at"))
                .agg(F.count(F.lit(1)).alias("requests")).withColumn("commits", zero))
    commits = (archive.groupBy(ascii_lower(F.col("author_login")).alias("login"), F.col("author_ts").alias("at"))
               .agg(F.count(F.lit(1)).alias("commits")))
    commits = commits.join(requests.select("login").distinct(), "login", "left_semi").withColumn("requests", zero)
    line = (requests.unionByName(commits).groupBy("login", "at").agg(F.sum("requests").alias("requests"), F.sum("commits").alias("commits"))
            .withColumn("day", F.floor(F.unix_seconds("at") / 86400)))

    def earlier(*keys: str, order: str) -> F.Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("requests").over(window), zero)

    days = line.groupBy("login", "day").agg(F.sum("requests").alias("requests"))
    days = days.select("login", "day", earlier("login", order="day").alias("days_before"))
    found_by = F.col("day_before") + F.col("days_before")
    counted = line.withColumn("day_before", earlier("login", "day", order="at")).join(days, ["login", "day"])
    totals = counted.groupBy("login").agg(
        F.sum("requests").alias("requests"), F.sum(F.col("commits") * found_by).alias("messages"),
        F.sum(F.when(found_by > 0, F.col("commits")).otherwise(zero)).alias("once"))
    return totals.select("login", F.when(F.col("requests") > 1, F.col("requests")).otherwise(zero).alias("overlapping_requests"),
                         "messages", (F.col("messages") - F.col("once")).alias("repeated_messages"))
