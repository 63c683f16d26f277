"""File helpers on the cluster file system (through Hadoop's FileSystem API,
so the same code works on local disks, HDFS and object stores)."""

from __future__ import annotations

import re
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def list_versions(spark: SparkSession, path: str, prefix: str = "v") -> list[int]:
    """Sorted numbers ``n`` of the ``<prefix>=<n>`` folders under ``path``."""
    pattern = re.compile(rf"^{re.escape(prefix)}=(-?\d+)$")
    found = [pattern.match(name) for name in list_children(spark, path)]
    return sorted(int(m.group(1)) for m in found if m)


def write_once(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> bool:
    """Write ``df`` to ``path`` unless a complete copy is already there.

    The data is written to a hidden sibling folder and renamed into place, so
    readers (including file streams) never see a partial folder, and a retried
    step whose output already exists writes nothing: outputs of a step that is
    deterministic per batch are therefore applied exactly once. Returns True
    when this call wrote the data."""
    spark = df.sparkSession
    if exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(staging)
    fs, target = _fs(spark, path)
    _, source = _fs(spark, staging)
    if not fs.rename(source, target):
        if exists(spark, path):
            return False
        raise IOError(f"could not move {staging} to {path}")
    return True


# Local disks have no exclusive rename; there the sessions of one process take turns.
_one_at_a_time = threading.Lock()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` in one step; False when someone else has created it."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    fs.mkdirs(target.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    with _one_at_a_time:
        try:
            context.rename(draft, target, options)
            return True
        except Py4JJavaError:
            if not fs.exists(target):
                raise
            fs.delete(draft, False)
            return False


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, source = _fs(spark, path)
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def modified_times(spark: SparkSession, path: str) -> dict[str, float]:
    """Names of the entries directly under ``path`` and when each was written (seconds)."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return {}
    return {s.getPath().getName(): s.getModificationTime() / 1000 for s in fs.listStatus(folder)}
