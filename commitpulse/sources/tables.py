"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUEST_LINES = "request_lines"
REQUEST_LOG = "request_log"
REPOSITORIES = "repositories"
COMMIT_ARCHIVE = "commit_archive"
COMMIT_LOG = "commit_log"

# Column lists of the tables; reading through them keeps scans pruned to
# exactly what the jobs use, whatever else the files carry.
LOG_COLUMNS = ["seq", "log_partition", "key", "value", "log_time"]
TABLE_COLUMNS = {
    REQUEST_LINES: ["line_id", "file_name", "line_no", "line"],
    REQUEST_LOG: LOG_COLUMNS,
    REPOSITORIES: ["full_name", "language", "stargazers_count", "forks_count"],
    COMMIT_ARCHIVE: ["url", "sha", "comments_url", "author_login", "committer_login",
                     "author_ts", "committer_ts"],
    COMMIT_LOG: LOG_COLUMNS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than cores.

    A large log arrives as many files and splits, and this is a no-op; a log
    held in one file with one row group would otherwise be decoded by a
    single task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
