"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions) and
# last-wins duplicate JSON keys for strict message decoding.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "commitpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for the commitpulse jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, quarantines and intermediate tables below it, so
    every executor can read them back. A local-mode session that names none
    gets a scratch folder (one machine is the whole cluster there); on a
    cluster a missing setting is an error, never a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        return set_shared_dir_if_unset(spark, tempfile.mkdtemp(prefix="commitpulse-"))
    raise RuntimeError("spark.checkpoint.dir is not set on this session")


def set_shared_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Name ``path`` as the working folder unless the session already has one."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    os.makedirs(path, exist_ok=True)
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return spark.sparkContext.getCheckpointDir() or path
