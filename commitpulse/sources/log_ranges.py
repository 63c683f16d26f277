"""Ranges of seqs that producers reserve in a keyed log before they write.

A reservation is a small file below ``<log>/_ranges``, named after the range's first seq. It is
created only if no other producer has created it; who comes second takes the next range. The latest
file also tells where the log ends, so an append need not scan the log."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from commitpulse.sources.files import create_file, exists, is_folder, list_children, modified_times, read_file

# A reserved range without records after this time belongs to a producer that has stopped.
ABANDONED_AFTER_SECONDS = 24 * 3600


class LogStart(NamedTuple):
    """Where an append starts, and over how many partitions the log spreads its keys."""

    seq: int
    partitions: int


def _folder(log_path: str) -> str:
    return f"{log_path}/_ranges"


def reserve(spark: SparkSession, log_path: str, records: int, segment: str,
            first_start: Callable[[], LogStart]) -> LogStart:
    """Reserve the next ``records`` seqs for ``segment``. ``first_start`` tells where a log without
    reservations ends."""
    start = None
    while True:
        names = [name for name in list_children(spark, _folder(log_path)) if not name.startswith(".")]
        start = _end_of(spark, log_path, max(names)) if names else start or first_start()
        if not records:
            return start
        entry = f"{start.seq + records}\n{start.partitions}\n{segment}"
        if create_file(spark, f"{_folder(log_path)}/{start.seq:020d}", entry):
            return start


def _end_of(spark: SparkSession, log_path: str, name: str) -> LogStart:
    end, partitions, _ = read_file(spark, f"{_folder(log_path)}/{name}").split("\n")
    return LogStart(int(end), int(partitions))


def first_unwritten(spark: SparkSession, log_path: str) -> int | None:
    """The first seq that is reserved and still being written, or None."""
    if not is_folder(spark, _folder(log_path)):
        return None
    oldest = time.time() - ABANDONED_AFTER_SECONDS
    for name, written in sorted(modified_times(spark, _folder(log_path)).items()):
        if name.startswith(".") or written < oldest:
            continue
        segment = read_file(spark, f"{_folder(log_path)}/{name}").split("\n")[2]
        if not exists(spark, f"{log_path}/segment={segment}"):
            return int(name)
    return None
