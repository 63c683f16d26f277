"""The streaming ingestion job appends the same messages as the batch job,
also when the request log arrives in several files and the job restarts."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from commitpulse.plans import ingestion
from commitpulse.sources.keyed_log import read_log
from commitpulse.sources.tables import COMMIT_ARCHIVE, REPOSITORIES, read_table
from commitpulse.streaming.ingest import appended_messages, run_request_stream


def test_stream_ingestion_equals_batch_across_files_and_restart(spark, sf001, workdir):
    requests = read_log(spark, f"{sf001}/request_log.parquet")
    cut = requests.agg(F.percentile_approx("seq", 0.5)).first()[0]
    log_dir = f"{workdir}/requests"
    requests.where(F.col("seq") <= cut).coalesce(1).write.parquet(f"{log_dir}/segment=0")
    archive = read_table(spark, sf001, COMMIT_ARCHIVE)
    repositories = read_table(spark, sf001, REPOSITORIES)
    out = f"{workdir}/commits"
    run_request_stream(spark, log_dir, archive, repositories, out, f"{workdir}/job")
    time.sleep(1.1)
    requests.where(F.col("seq") > cut).coalesce(1).write.parquet(f"{log_dir}/segment=1")
    run_request_stream(spark, log_dir, archive, repositories, out, f"{workdir}/job")
    got = sorted((r.request_seq, r.key, r.value) for r in appended_messages(spark, out).collect())
    expected = sorted((r.request_seq, r.key, r.value)
                      for r in ingestion.publish_commits(spark, sf001).collect())
    assert got == expected
    seqs = [r.seq for r in appended_messages(spark, out).collect()]
    assert len(set(seqs)) == len(seqs)
