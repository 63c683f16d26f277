"""Reading account request text files into numbered lines.

Large files are read in splits by many tasks. A line's number is its place within its split plus the
lines of all earlier splits of the file, so that no file has to fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitpulse.session import prepare_session, shared_dir


def _decoded_name(name: Column) -> Column:
    """Undo percent-encoding; a plus sign stays, and so does a name that isn't encoded."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _lines_before(splits: DataFrame) -> DataFrame:
    """For each split (file_name, start, lines, first) the lines of all splits before it, over all
    files in name order. Only totals of whole partitions are summed in one task."""
    ordered = splits.orderBy("file_name", "start").checkpoint().withColumn("part", F.spark_partition_id())
    earlier = lambda window: F.coalesce(F.sum("lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ordered.groupBy("part").agg(F.sum("lines").alias("lines"))
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("parts_before"))
    within = ordered.withColumn("before", earlier(Window.partitionBy("part").orderBy("file_name", "start")))
    return (within.join(parts, "part").withColumn("before", F.col("before") + F.col("parts_before"))
            .drop("part", "parts_before", "lines"))


def read_request_files(spark: SparkSession, path: str, escaped_names: bool = False) -> DataFrame:
    """One row per line of the UTF-8 text files in a folder, or of one file.

    Lines end at a line feed, a carriage return or both together. Blank lines count, a line break at
    the end of a file adds none, and an empty file has no row. Texts are unchanged, but for a byte
    order mark that opens a file. ``escaped_names`` says that characters which can't stand in a file
    name were written percent-encoded. As everywhere in Spark, files whose name begins with a dot or
    an underscore are passed over.

    Columns: line_id (distinct, rising with file_name and line_no), file_name, line_no (from 1), line."""
    prepare_session(spark)
    shared_dir(spark)
    name = _decoded_name(F.col("_metadata.file_name"))
    lines = spark.read.text(path).select(
        (_decoded_name(name) if escaped_names else name).alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    # A split is read in order by one task: its places follow each other without a gap.
    splits = lines.groupBy("file_name", "start").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    before = _lines_before(splits)
    files = before.groupBy("file_name").agg(F.min("before").alias("file_before"))
    before = before.join(files, "file_name")
    numbered = lines.join(before, ["file_name", "start"]).withColumn(
        "line_id", F.col("before") + F.col("place") - F.col("first") + 1)
    return numbered.select("line_id", "file_name", (F.col("line_id") - F.col("file_before")).cast("int").alias("line_no"), "line")
