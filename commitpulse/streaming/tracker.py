"""Per-URL commit tracking over a stream of the commit log.

Each micro-batch is folded to one state per URL and joined with the states kept from earlier batches
(see :mod:`commitpulse.operators.states`). From that the batch handler derives, as far as the job
needs them:

* ``first``   first-seen rows of URLs whose first record arrived in this batch
* ``latest``  the new current state of the batch's URLs
* ``deltas``  -1 for the groups a revised commit leaves, +1 for those it joins
* ``pairs``   (day, login) of every new changelog version (login may be NULL)
* ``committers`` the batch's distinct committer logins

States are written per batch for the changed URLs only; after ``COMPACT_AFTER`` batches one
folder takes them all up. What came earlier is decided by batch ids, never by a clock.

All outputs are written once per batch id, so downstream jobs reading
them as file streams see every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.operators import states as ST
from commitpulse.operators.commits import decode_commits
from commitpulse.operators.ingest import one_of_each_message
from commitpulse.sources.files import list_versions, write_once
from commitpulse.sources.tables import spread_scan
from commitpulse.streaming.runner import StreamJob, batch_path, ensure_folder, write_batch

FIRST_SCHEMA = ("seq long, log_time timestamp, url string, committer_login string, "
                "author_login string, author_date string, language string, event_time timestamp")
LATEST_SCHEMA = ("url string, login string, date string, language string, "
                 "event_time timestamp, day string")
DELTA_SCHEMA = "table_name string, day string, login string, language string, delta long"
PAIR_SCHEMA = "day string, login string"
COMMITTER_SCHEMA = "committer_login string"
OUTPUTS = ("first", "latest", "deltas", "pairs", "committers")
COMPACT_AFTER = 20


def states_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """States of all URLs as they stood before a batch (url and STATE_COLUMNS)."""
    whole = max((b for b in list_versions(spark, f"{out}/all_states", "batch_id") if b < batch_id), default=None)
    changes = [b for b in list_versions(spark, f"{out}/states", "batch_id") if (-1 if whole is None else whole) < b < batch_id]
    paths = [batch_path(f"{out}/states", b) for b in changes]
    paths += [] if whole is None else [batch_path(f"{out}/all_states", whole)]
    if not paths:
        # The limit shows the planner that there are none, and it leaves the join with them out.
        return spark.createDataFrame([], ST.STATE_SCHEMA).limit(0)
    states = spark.read.schema(ST.STATE_SCHEMA).parquet(*paths)
    if len(paths) == 1:
        return states
    # A URL's newest state has seen all records of the older ones; each of its fields only grows.
    return states.groupBy("url").agg(*[(F.min if c == "first" else F.max)(c).alias(c) for c in ST.STATE_COLUMNS])


def handle_batch(records: DataFrame, batch_id: int, out: str, outputs: tuple[str, ...] = OUTPUTS, from_requests: bool = False) -> None:
    """Derive and write the outputs of one micro-batch of log records.

    ``from_requests`` says that ingestion wrote the log, whose many equal messages are then read as one."""
    spark = records.sparkSession
    if from_requests:
        records = one_of_each_message(records)
    decoded = decode_commits(spread_scan(records)).drop("log_partition", "committer_date", "repo_full_name", "forks_count")
    # The states alone read the records once; then only the fields that they hold are decoded and nothing is kept.
    if set(outputs) & {"pairs", "deltas", "committers"}:
        decoded = decoded.persist()
    known = states_before(spark, out, batch_id)
    joined = ST.joined_states(ST.fold_records(decoded), known).persist()
    try:
        if "first" in outputs:
            write_batch(ST.first_seen(joined), f"{out}/first", batch_id)
        if "latest" in outputs:
            write_batch(ST.current_rows(joined), f"{out}/latest", batch_id)
        if "pairs" in outputs or "deltas" in outputs:
            pairs = ST.version_authors(decoded, joined).persist()
            try:
                if "pairs" in outputs:
                    write_batch(pairs, f"{out}/pairs", batch_id)
                if "deltas" in outputs:
                    # An author that a later version of the same batch replaced is reported too, with its count.
                    none = F.lit(None).cast("string")
                    seen = pairs.where("login IS NOT NULL").select("login").distinct().select(
                        F.lit("commits_by_login").alias("table_name"), none.alias("day"), "login", none.alias("language"),
                        F.lit(0).cast("long").alias("delta"))
                    write_batch(ST.group_changes(joined).unionByName(seen), f"{out}/deltas", batch_id)
            finally:
                pairs.unpersist()
        if "committers" in outputs:
            write_batch(decoded.select("committer_login").distinct(), f"{out}/committers", batch_id)
        write_batch(joined.select("url", "new.*"), f"{out}/states", batch_id)
        if batch_id % COMPACT_AFTER == COMPACT_AFTER - 1:
            write_once(states_before(spark, out, batch_id + 1), batch_path(f"{out}/all_states", batch_id))
    finally:
        joined.unpersist()
        decoded.unpersist()


def tracker_job(log_stream: DataFrame, out: str, checkpoint: str, outputs: tuple[str, ...] = OUTPUTS,
                from_requests: bool = False) -> StreamJob:
    """The tracker over a log stream of any source."""
    for folder in outputs:
        ensure_folder(log_stream.sparkSession, f"{out}/{folder}")
    return StreamJob(log_stream, lambda df, b: handle_batch(df, b, out, outputs, from_requests), checkpoint, "append")
