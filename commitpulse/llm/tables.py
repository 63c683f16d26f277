"""Small table helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from commitpulse.session import shared_dir


_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, with all its columns."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows the table's
    real size when it picks a join. The shuffle files of the write go when it ends. Each call makes a folder
    of its own. Within ``temporary_tables`` the folder goes when that block ends, or with ``keep`` when the
    block around it ends, if there is one."""
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    blocks = _written.get()
    if owners := blocks[:-1] if keep else blocks:
        owners[-1].append(path)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialise`` writes within this block when it ends. What is used later
    must be written with ``keep``."""
    written: list[str] = []
    outer = _written.set((*_written.get(), written))
    try:
        yield
    finally:
        _written.reset(outer)
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
