"""Jobs that read and append keyed logs: the request producer, the batch
ingestion job and a consumer scan with saved positions.

Each job takes its output folders as arguments. The ``*_in_workdir`` variants
place them in a fresh folder under the session's shared working folder
(``spark.checkpoint.dir``), for runs that need no fixed location.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.functions.intervals import DEFAULT_AS_OF
from commitpulse.operators import ingest as I
from commitpulse.operators import requests as RQ
from commitpulse.operators.commits import decode_commits
from commitpulse.operators.dedup import without_repeats
from commitpulse.operators.summary import all_metrics
from commitpulse.session import prepare_session, shared_dir
from commitpulse.sources import keyed_log as KL
from commitpulse.sources.files import list_versions, write_once
from commitpulse.sources.request_files import read_request_files
from commitpulse.sources.tables import (COMMIT_ARCHIVE, COMMIT_LOG, REPOSITORIES, REQUEST_LINES,
                                        REQUEST_LOG, read_table, table_path)


def new_workdir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return f"{shared_dir(spark).rstrip('/')}/commitpulse/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, path: str | None) -> DataFrame:
    """Write ``df`` as one run below ``path`` (default: a fresh folder of ``job``) and read that run back."""
    run = f"{path or new_workdir(df.sparkSession, job)}/run={uuid.uuid4().hex}"
    write_once(df, run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def write_metric_tables(metrics: DataFrame, name: str, path: str) -> DataFrame:
    """Write one table per value of column ``name`` as a run below ``path`` and read them back."""
    run = f"{path}/run={uuid.uuid4().hex}"
    metrics.write.partitionBy(name).parquet(run)
    return metrics.sparkSession.read.schema(metrics.schema).parquet(run).select(*metrics.columns)


def publish_request_lines(lines: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Whole request producer: from request file lines, quarantine those that are not one JSON
    object (with file and line number), drop requests without login or interval, and append keyed
    request records to the request log in (file_name, line_no) order. Returns the appended records:
    line_id, key, value, seq."""
    write_once(RQ.account_file_rejects(lines), f"{quarantine_path}/run={uuid.uuid4().hex}")
    ordered = RQ.valid_request_lines(lines).select(
        "line_id", "file_name", "line_no", F.col("login").alias("key"),
        RQ.request_message(F.col("login"), F.col("interval")).alias("value"))
    appended = KL.append_keyed_log(lines.sparkSession, log_path, ordered, ["file_name", "line_no"])
    return appended.select("line_id", "key", "value", "seq")


def publish_request_file(spark: SparkSession, base_dir: str, log_path: str,
                         quarantine_path: str) -> DataFrame:
    """The request producer over the ``request_lines`` table."""
    prepare_session(spark)
    return publish_request_lines(read_table(spark, base_dir, REQUEST_LINES), log_path, quarantine_path)


def request_files_to_metrics(spark: SparkSession, files: str, base_dir: str, work_dir: str,
                             as_of: _dt.datetime = DEFAULT_AS_OF, escaped_names: bool = False) -> DataFrame:
    """Everything in one run: read the request text files below ``files``, append their requests to
    a request log, expand that into a commit log with the archive and repositories of ``base_dir``,
    and compute every metric of the commits found.

    ``work_dir`` holds the logs, the quarantines and one table per metric. Returns all metrics as
    (metric, key1, key2, value); a commit that several requests found counts once."""
    lines = read_request_files(spark, files, escaped_names)
    request_log, commit_log = f"{work_dir}/request_log", f"{work_dir}/commit_log"
    publish_request_lines(lines, request_log, f"{work_dir}/rejected_lines")
    expand_requests_to_commits(spark, base_dir, commit_log, f"{work_dir}/ingestion", as_of, request_log)
    return write_metric_tables(all_metrics(decode_commits(I.one_of_each_message(KL.read_log(spark, commit_log)))), "metric", f"{work_dir}/metrics")


def publish_request_file_in_workdir(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_workdir(spark, "publish_request_file")
    return publish_request_file(spark, base_dir, f"{work}/request_log", f"{work}/rejects")


def commit_messages(spark: SparkSession, base_dir: str, found: DataFrame) -> DataFrame:
    """Found commits with their repositories, as keyed messages."""
    return I.publish_commits(I.commit_records(I.commits_with_repository(found, read_table(spark, base_dir, REPOSITORIES))))


def expand_requests_to_commits(spark: SparkSession, base_dir: str, commit_log_path: str,
                               state_path: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                               request_log_path: str | None = None, workers: int = 1) -> DataFrame:
    """Whole ingestion job in batch: read the request log from the saved
    position, quarantine undecodable requests, compute cutoffs, find and
    enrich commits, append commit messages keyed by url to the commit log and
    then save the request log position. Returns the appended records:
    request_seq, key, value, seq.

    Several ``workers`` share the requests and append at the same time. The requests are dealt by
    their seq, so those of a busy account spread over all workers.

    The appended segments and the quarantine are named after the position the
    run started from, so a run that stopped after appending but before saving
    its position appends nothing twice when it is run again. It then also keeps its number of workers."""
    prepare_session(spark)
    source = request_log_path or table_path(base_dir, REQUEST_LOG)
    positions = f"{state_path}/positions"
    requests = KL.scan_keyed_log(spark, source, positions)
    versions = list_versions(spark, positions)
    run = "start" if not versions else f"v{versions[-1]}"
    # What this run covers is fixed before it appends: a rerun after a crash takes the same requests,
    # however far the request log has grown since.
    planned = f"{state_path}/planned/after={run}"
    write_once(requests.groupBy("log_partition").agg(F.max("seq").alias("last_seq"), F.lit(workers).alias("workers")), planned)
    ends = spark.read.schema("log_partition int, last_seq long, workers int").parquet(planned)
    workers = ends.agg(F.max("workers")).first()[0] or 1
    requests = (requests.join(ends, "log_partition").where("seq <= last_seq").select(*requests.columns))
    consumer = hashlib.sha1(state_path.encode()).hexdigest()[:12]
    write_once(RQ.request_decode_rejects(requests), f"{state_path}/rejects/after={run}")
    cutoffs = RQ.request_cutoffs(RQ.decode_requests(requests), as_of)

    def expand(worker: int) -> DataFrame:
        share = cutoffs.where(F.pmod(F.xxhash64("seq"), F.lit(workers)) == worker) if workers > 1 else cutoffs
        name = f"ingest-{consumer}-after-{run}" + (f"-{worker}-of-{workers}" if workers > 1 else "")
        return I.append_requested_messages(share, read_table(spark, base_dir, COMMIT_ARCHIVE), read_table(spark, base_dir, REPOSITORIES),
                                           commit_log_path, name)

    with ThreadPoolExecutor(workers) as pool:
        appended = reduce(DataFrame.unionByName, pool.map(expand, range(workers)))
    KL.save_positions(spark, requests, positions)
    return appended.select("request_seq", "key", "value", "seq")


def parallel_request_ingestion_in_workdir(spark: SparkSession, base_dir: str, workers: int = 3) -> DataFrame:
    """Several ingestion workers over the request log, appending to one new commit log at once."""
    work = new_workdir(spark, "parallel_request_ingestion")
    return expand_requests_to_commits(spark, base_dir, f"{work}/commit_log", f"{work}/state", workers=workers)


def append_missing_commits(spark: SparkSession, base_dir: str, commit_log_path: str, quarantine_path: str,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the requested commits that the commit log doesn't hold yet, each once, and return the
    appended records: key, value, seq. Undecodable requests go to the quarantine.

    Running it again adds nothing, and a deleted commit stays deleted. Runs must follow one another: two at
    the same time can't see each other's commits."""
    prepare_session(spark)
    requests = KL.read_log(spark, table_path(base_dir, REQUEST_LOG))
    write_once(RQ.request_decode_rejects(requests), f"{quarantine_path}/run={uuid.uuid4().hex}")
    wanted = I.earliest_requests(RQ.request_cutoffs(RQ.decode_requests(requests), as_of))
    found = I.commits_since_cutoff(wanted, read_table(spark, base_dir, COMMIT_ARCHIVE))
    missing = I.missing_commits(found, KL.read_log(spark, commit_log_path))
    return KL.append_keyed_log(spark, commit_log_path, commit_messages(spark, base_dir, missing), ["key"]).select("key", "value", "seq")


def expand_requests_to_commits_in_workdir(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_workdir(spark, "expand_requests_to_commits")
    return expand_requests_to_commits(spark, base_dir, f"{work}/commit_log", f"{work}/state")


def scan_and_save(spark: SparkSession, log_path: str, positions_path: str) -> DataFrame:
    """Consumer read: records from the saved position (or the start), then
    save the position after the last record read, per partition."""
    read = KL.scan_keyed_log(spark, log_path, positions_path)
    KL.save_positions(spark, read, positions_path)
    return read


def scan_commit_log_in_workdir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the commit log as a new consumer (no saved position yet)."""
    prepare_session(spark)
    work = new_workdir(spark, "scan_keyed_log")
    return scan_and_save(spark, table_path(base_dir, COMMIT_LOG), f"{work}/positions")


def compact_commit_log(spark: SparkSession, base_dir: str, new_log_path: str) -> DataFrame:
    """Write the commit log without repeated deliveries to a new location and return it read back.
    Every metric is the same on both logs; the old one is left as it is."""
    prepare_session(spark)
    write_once(without_repeats(read_table(spark, base_dir, COMMIT_LOG)), f"{new_log_path}/segment=compacted")
    return KL.read_log(spark, new_log_path)


def compact_commit_log_in_workdir(spark: SparkSession, base_dir: str) -> DataFrame:
    return compact_commit_log(spark, base_dir, f"{new_workdir(spark, 'compact_commit_log')}/commit_log")
