"""Running Structured Streaming jobs and reading their per-batch outputs.

Every streaming job here writes through ``foreachBatch`` into one folder per
micro-batch (``<out>/batch_id=<n>``), written once (see
:func:`commitpulse.sources.files.write_once`). Together with the query's
checkpoint (source offsets and state) this gives exactly-once output: a batch
replayed after a failure finds its folder complete and writes nothing, or
writes the identical content it would have written.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitpulse.session import prepare_session
from commitpulse.sources.files import _fs, exists, list_versions, write_once

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Session settings for the stateful jobs: UTC, and the RocksDB state
    store, which keeps per-key state on local disk instead of the JVM heap."""
    prepare_session(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return spark


def ensure_folder(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
    return path


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int, fmt: str = "parquet") -> None:
    write_once(df, batch_path(out, batch_id), fmt)


@dataclass
class StreamJob:
    """A stream, what to do with its micro-batches, and the checkpoint that holds its progress."""

    stream: DataFrame
    handler: Callable[[DataFrame, int], None]
    checkpoint: str
    output_mode: str = "update"

    def start(self, every: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
        """Start the query: with a micro-batch ``every`` so often, or until it has caught up.

        The state of a job is split into as many partitions as the session's
        shuffle partitions when the job first starts (the checkpoint keeps that
        number); ``state_partitions`` (default: the cluster's total cores) sets it
        for this query only, since a started query works on its own copy of the
        session settings."""
        spark = self.stream.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (self.stream.writeStream.outputMode(self.output_mode).foreachBatch(self.handler)
                  .option("checkpointLocation", self.checkpoint).trigger(**trigger))
        partitions = state_partitions or spark.sparkContext.defaultParallelism
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)


def _raise_failure(query: StreamingQuery) -> None:
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until_caught_up(jobs: list[StreamJob]) -> None:
    """Run the jobs one after another, each until it has processed everything available. Running
    again with the same checkpoints continues where the last run ended."""
    for job in jobs:
        query = job.start()
        query.awaitTermination()
        _raise_failure(query)


def run_until_stopped(jobs: list[StreamJob], stop: Callable[[], bool], every: str = "10 seconds",
                      look_every: float = 1.0) -> None:
    """Run all jobs at once, with a micro-batch ``every`` so often, until ``stop()`` is true.

    ``stop`` is asked every ``look_every`` seconds; a file that someone creates will do:
    ``lambda: exists(spark, path)``. When one job fails the others are stopped and the failure is
    raised. Jobs stopped in the middle of a batch redo it in the next run."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(every))
        while not stop():
            for query in queries:
                if not query.isActive:
                    _raise_failure(query)
            time.sleep(look_every)
    finally:
        for query in queries:
            query.stop()


def latest_batch_before(spark: SparkSession, out: str, batch_id: int) -> int | None:
    """The largest batch id below ``batch_id`` with an output folder, or None."""
    earlier = [b for b in list_versions(spark, out, prefix="batch_id") if b < batch_id]
    return max(earlier) if earlier else None


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All per-batch outputs of a job with their ``batch_id`` (empty when the
    job has produced nothing yet)."""
    if not exists(spark, out) or not _has_batches(spark, out):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.schema(f"{schema}, batch_id long").parquet(out)


def _has_batches(spark: SparkSession, out: str) -> bool:
    fs, hpath = _fs(spark, out)
    return any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(hpath))


def latest_per_key(spark: SparkSession, out: str, schema: str, keys: list[str]) -> DataFrame:
    """The latest emitted row per key (largest batch id) over a job's outputs."""
    rows = read_batches(spark, out, schema)
    values = [c.strip().split(" ")[0] for c in schema.split(",")]
    payload = [c for c in values if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in payload]).select(*values)
