"""The ingestion job as a stream: newly arriving requests are expanded into
enriched commit messages and appended to the commit log.

The archive and repository tables are static sides of each micro-batch's
joins. Every micro-batch quarantines its undecodable requests and appends its
messages as one log segment named after the batch id, both written once, so a
batch replayed after a restart appends nothing twice and no request is
skipped: the checkpoint records the request log position only after the
batch's outputs exist.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from commitpulse.functions.intervals import DEFAULT_AS_OF
from commitpulse.operators import ingest as I
from commitpulse.operators import requests as RQ
from commitpulse.sources.keyed_log import read_log_stream
from commitpulse.streaming.runner import StreamJob, ensure_folder, prepare_streaming, run_until_caught_up, write_batch


def expand_batch(requests: DataFrame, batch_id: int, archive: DataFrame, repositories: DataFrame,
                 commit_log_path: str, rejects_path: str, as_of: _dt.datetime,
                 job: str = "requests") -> None:
    requests = requests.persist()
    try:
        write_batch(RQ.request_decode_rejects(requests), rejects_path, batch_id)
        cutoffs = RQ.request_cutoffs(RQ.decode_requests(requests), as_of)
        I.append_requested_messages(cutoffs, archive, repositories, commit_log_path, f"{job}-batch-{batch_id:012d}")
    finally:
        requests.unpersist()


def request_job(requests: DataFrame, archive: DataFrame, repositories: DataFrame, commit_log_path: str,
                work_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> StreamJob:
    """Expand a stream of the request log, of any source, into the commit log."""
    prepare_streaming(requests.sparkSession)
    ensure_folder(requests.sparkSession, commit_log_path)
    # Segments carry the job's own id, so jobs that share a commit log don't take each other's
    # batches for their own.
    job = hashlib.sha1(work_dir.encode()).hexdigest()[:12]
    return StreamJob(requests, lambda df, b: expand_batch(df, b, archive, repositories, commit_log_path,
                                                          f"{work_dir}/rejects", as_of, job),
                     f"{work_dir}/checkpoint", "append")


def run_request_stream(spark: SparkSession, request_log_path: str, archive: DataFrame,
                       repositories: DataFrame, commit_log_path: str, work_dir: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF,
                       max_files_per_trigger: int | None = None) -> None:
    """Expand everything available in the request log, then stop; run again to
    continue from the checkpoint."""
    requests = read_log_stream(spark, request_log_path, max_files_per_trigger)
    run_until_caught_up([request_job(requests, archive, repositories, commit_log_path, work_dir, as_of)])


def appended_messages(spark: SparkSession, commit_log_path: str) -> DataFrame:
    """The messages the job appended: request_seq, key, value (and seq)."""
    return (spark.read.schema("seq long, key string, value string, request_seq long")
            .parquet(commit_log_path).select("request_seq", "key", "value", "seq"))
