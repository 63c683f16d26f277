"""Keyed logs stored as folders of Parquet files.

A keyed log holds records ``(seq, log_partition, key, value, log_time)``;
``seq`` is the record's position and rises per key, and a key always lands in
the same ``log_partition``. Producers append files, never rewrite them;
consumers remember the next ``seq`` to read per partition.

Consumer positions live in their own folder as numbered versions
``v=<n>`` of a tiny table ``(log_partition, next_seq)``; a version is written
completely before it counts, so a crash never leaves a half-saved position.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitpulse.session import shared_dir
from commitpulse.sources import log_ranges as LR
from commitpulse.sources.files import exists, is_folder, list_children, list_versions, write_once

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_time", T.TimestampType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
POSITION_SCHEMA = "log_partition int, next_seq long"
FILE_SEQS = 1 << 20
COPIES_PER_TASK = 1 << 16
# Delta encodings make seqs that follow each other, and texts equal to the one before, cost next to nothing.
DELTA_ENCODED = {"parquet.writer.version": "PARQUET_2_0"}


class Copies(NamedTuple):
    """How an append logs each record several times, as often as its ``copies`` column says.

    ``make`` turns a record with the first of its seqs into that many records with seqs one after another.
    ``in_place`` says that it does so without moving records between tasks."""

    make: Callable[[DataFrame], DataFrame]
    in_place: bool


def _source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A log may be a folder of files or a single Parquet file."""
    if path.endswith(".parquet") and not is_folder(spark, path):
        return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}
    return path, {}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log as a batch DataFrame."""
    folder, options = _source(spark, path)
    return spark.read.schema(LOG_SCHEMA).options(**options).parquet(folder).select(*LOG_COLUMNS)


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream: files are read in the order they were appended."""
    folder, options = _source(spark, path)
    # The segments' own column is named, as a log may get its first segment after the stream starts.
    reader = spark.readStream.schema(T.StructType([*LOG_SCHEMA.fields, T.StructField("segment", T.StringType())])).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*LOG_COLUMNS)


def read_positions(spark: SparkSession, positions_path: str | None) -> DataFrame | None:
    """The latest saved position of a consumer, or None when none is saved."""
    if not positions_path:
        return None
    versions = list_versions(spark, positions_path)
    if not versions:
        return None
    return spark.read.schema(POSITION_SCHEMA).parquet(f"{positions_path}/v={versions[-1]}")


def scan_keyed_log(spark: SparkSession, log_path: str,
                   positions_path: str | None = None) -> DataFrame:
    """Records at or after the consumer's saved position (per partition);
    partitions without a position, or no position at all, read from the start.
    Rows come back unchanged, NULL keys and values included."""
    log = read_log(spark, log_path)
    # Seqs that a slower producer has reserved but not yet written are left for the next scan.
    unwritten = LR.first_unwritten(spark, log_path)
    if unwritten is not None:
        log = log.where(F.col("seq") < unwritten)
    positions = read_positions(spark, positions_path)
    if positions is None:
        return log
    # One row per log partition: a table bounded by the partition count.
    joined = log.join(F.broadcast(positions), "log_partition", "left")
    return (joined.where(F.col("next_seq").isNull() | (F.col("seq") >= F.col("next_seq")))
            .select(*LOG_COLUMNS))


def save_positions(spark: SparkSession, read: DataFrame, positions_path: str) -> DataFrame:
    """Save the position after the last record of ``read`` per partition,
    keeping earlier positions of partitions ``read`` did not touch."""
    new = read.groupBy("log_partition").agg((F.max("seq") + 1).alias("next_seq"))
    old = read_positions(spark, positions_path)
    merged = new if old is None else (new.unionByName(old).groupBy("log_partition")
                                      .agg(F.max("next_seq").alias("next_seq")))
    versions = list_versions(spark, positions_path)
    number = versions[-1] + 1 if versions else 0
    write_once(merged.coalesce(1), f"{positions_path}/v={number}")
    return spark.read.schema(POSITION_SCHEMA).parquet(f"{positions_path}/v={number}")


def log_high_water(spark: SparkSession, log_path: str) -> int:
    """Largest seq in the log, -1 for an empty or missing log."""
    if not exists(spark, log_path):
        return -1
    value = read_log(spark, log_path).agg(F.max("seq")).first()[0]
    return -1 if value is None else int(value)


def append_keyed_log(spark: SparkSession, log_path: str, records: DataFrame,
                     order_by: list[str], partitions: int = 16,
                     segment: str | None = None, copies: Copies | None = None) -> DataFrame:
    """Append ``records`` (key, value and any provenance columns) to the log.

    New seqs follow the log's end without a gap, in the ``order_by`` order. Each append first
    reserves its seqs (see :mod:`commitpulse.sources.log_ranges`), so several producers can append
    at once. A key keeps the partition it already uses; a new key gets ``hash(key) mod partitions``
    with the ``partitions`` of the log's first append. The batch lands as one new segment folder,
    written completely before it becomes visible; earlier segments are never rewritten. Returns
    the appended records as stored, with their provenance columns.

    With ``copies`` a record is sorted and numbered once for all its copies, which are made last.

    ``segment`` names the new segment; a caller that replays the same batch
    under the same name (a retried micro-batch) appends nothing twice."""
    if segment is not None and exists(spark, f"{log_path}/segment={segment}"):
        return spark.read.parquet(f"{log_path}/segment={segment}")
    segment = segment or uuid.uuid4().hex
    shared_dir(spark)
    # The checkpoint fixes each record's place: its partition in sort order and its row there.
    ordered = (records.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
               .withColumn("_part", F.shiftright("_place", 33)))
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    if copies:
        earlier = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        within = F.coalesce(F.sum("copies").over(earlier), F.lit(0))
    sizes = ordered.groupBy("_part").agg((F.sum("copies") if copies else F.count(F.lit(1))).alias("_size"))
    # One row per partition of the sort.
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", "_size", before.alias("_before"))
    total = offsets.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    base = LR.reserve(spark, log_path, total, segment, lambda: LR.LogStart(log_high_water(spark, log_path) + 1, partitions))
    rule = F.pmod(F.hash(F.coalesce(F.col("key"), F.lit(""))), F.lit(base.partitions)).cast("int")
    numbered = (ordered.withColumn("_within", within).join(F.broadcast(offsets), "_part")
                .withColumn("seq", F.lit(base.seq) + F.col("_before") + F.col("_within")))
    others = _keys_of_other_rules(spark, log_path, rule)
    if others is not None:
        numbered = numbered.join(others, "key", "left").withColumn("log_partition", F.coalesce("_known", rule))
    else:
        numbered = numbered.withColumn("log_partition", rule)
    extras = [c for c in records.columns if c not in LOG_COLUMNS]
    out = numbered.select("seq", "log_partition", "key", "value", F.current_timestamp().alias("log_time"), *extras)
    path = f"{log_path}/segment={segment}"
    # A key's records share one file, in order, for streams that take a few files at a time; a key
    # with very many records starts a new file every FILE_SEQS seqs.
    files = ["key", F.floor(F.col("seq") / FILE_SEQS)]
    if copies and copies.in_place:
        # The number of tasks follows the copies, not the few records that they are made of.
        tasks = max(total // FILE_SEQS, min(total // COPIES_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions")))) + 1
        out = copies.make(out.repartition(tasks, *files).sortWithinPartitions("seq"))
    else:
        out = (copies.make(out) if copies else out).repartition(*files).sortWithinPartitions("seq")
    write_once(out, path, **DELTA_ENCODED)
    return spark.read.schema(out.schema).parquet(path).select(*LOG_COLUMNS, *[c for c in out.columns if c not in LOG_COLUMNS])


def _keys_of_other_rules(spark: SparkSession, log_path: str, rule: Column) -> DataFrame | None:
    """Keys (key, _known) whose partition in the log isn't the one that ``rule`` gives.

    Only records that other producers wrote before the first append here can have such keys. They are
    looked up once and kept beside the log; None when there are none."""
    path = f"{log_path}/_keys"
    if not exists(spark, path):
        if all(name.startswith("_") for name in list_children(spark, log_path)):
            return None
        foreign = (read_log(spark, log_path).where(F.col("key").isNotNull() & (F.col("log_partition") != rule))
                   .select("key", F.col("log_partition").alias("_known")).distinct())
        write_once(foreign, path)
    others = spark.read.schema("key string, _known int").parquet(path)
    return None if others.isEmpty() else others


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows as log records: offset -> seq, partition ->
    log_partition, key and value decoded as UTF-8, timestamp -> log_time.

    Offsets rise per partition and a key stays in one partition, which is all
    the jobs need from ``seq``: every per-key order lies within one ``log_partition``."""
    return records.select(
        F.col("offset").alias("seq"), F.col("partition").cast("int").alias("log_partition"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("log_time"))


def read_kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                          starting_offsets: str = "earliest") -> DataFrame:
    """A topic as a log stream (needs Spark's Kafka connector on the classpath;
    the query's checkpoint then holds the consumer positions)."""
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return from_kafka_records(records)


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Keyed records (key, value) in the shape Spark's Kafka sink writes."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
