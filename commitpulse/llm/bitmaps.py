"""A fixed-size filter for a join on 64-bit hashes: one bit for each hash modulo the bitmap's size.

The bitmap has the same size for any input, so it can go to every task. Rows it lets pass still have to
be joined: it only keeps rows without a partner from being shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_bitmap(hashes: DataFrame, column: str, bits: int) -> bytes:
    """The bitmap of the long column's values; ``bits`` is a power of two and at least 8."""
    places = hashes.where(F.col(column).isNotNull()).select(F.pmod(column, F.lit(bits)).alias("bit"))
    words = places.groupBy(F.expr("cast(bit div 64 as int)").alias("word")).agg(
        F.expr("bit_or(shiftleft(cast(1 as bigint), cast(bit % 64 as int)))").alias("bits"))
    out = np.zeros(max(bits // 64, 1), dtype=np.int64)
    rows = words.toArrow()
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.tobytes()


def may_contain(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` have their bit set."""
    known = np.frombuffer(bitmap, np.uint64)
    bit = hashes & np.uint64(len(known) * 64 - 1)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
