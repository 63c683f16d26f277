"""Passages that repeat across documents: all runs of words in which each window of ``least_words`` words
also occurs in another document.

Windows are looked at only if they may repeat. Each has an anchor, the smallest hash of ``PREFIX`` words
in a row inside it. Which one this is depends on the words alone, so copies of a window have the same
anchor, and neighbouring windows mostly share theirs. Anchors are few; those of several documents go into
a fixed-size filter for the windows. These are then grouped by their hash, with the smallest and the largest
``doc_id`` of each, so documents aren't paired, however many share a passage.

Defined results: null, empty and short texts have no passages; repetition inside one document does not
count; rows that share a ``doc_id`` are one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.bitmaps import hash_bitmap, may_contain
from commitpulse.llm.tables import materialise, read
from commitpulse.llm.words import Words, rolling_hashes, split_words, text_chunks

PREFIX = 32
BITMAP_BITS = 1 << 26
FREQUENT = 2.0 ** -16      # share of all windows from which a repeated one goes to every task
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, size: int, best: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``best`` of the ``size`` values from each one on."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = best(out, np.concatenate([out[step:], np.full(min(step, len(out)), fill, dtype=np.uint64)]))
        width += step
    return out


def minimisers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions whose value is the smallest in some window of ``size`` values; ``_NONE`` never is."""
    least = _sliding(hashes, size, np.minimum, _NONE)
    reached = _sliding(least[::-1], size, np.maximum, np.uint64(0))[::-1]
    return np.flatnonzero((reached == hashes) & (hashes != _NONE))


def _prefixes(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The texts' words, and the hash of the ``PREFIX`` words from each one on."""
    words = split_words(texts)
    hashes, whole = rolling_hashes(words, PREFIX)
    hashes[~whole] = _NONE
    return words, hashes


def _anchors(docs: DataFrame, spread: int) -> DataFrame:
    """anchor, doc: the anchors of all windows that hold ``spread`` prefixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            words, hashes = _prefixes(texts)
            at = minimisers(hashes, spread)
            text = np.searchsorted(words.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), rows.column(0).take(pa.array(text))], ["anchor", "doc"])

    return docs.mapInArrow(run, "anchor long, doc long")


def _windows(docs: DataFrame, least_words: int, bitmap: bytes) -> DataFrame:
    """window (hash of its words), doc, at: the windows whose anchor is in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            words, hashes = _prefixes(texts)
            windows, whole = rolling_hashes(words, least_words)
            at = np.flatnonzero(whole)
            at = at[may_contain(bitmap, _sliding(hashes, least_words - PREFIX + 1, np.minimum, _NONE)[at])]
            text = np.searchsorted(words.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(windows[at].view(np.int64)), rows.column(0).take(pa.array(text)),
                                              pa.array(at - words.bounds[text], pa.int32())], ["window", "doc", "at"])

    return docs.mapInArrow(run, "window long, doc long, at int")


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """For each document that shares a passage of ``least_words`` words (``PREFIX`` at least) or more with
    another one: ``doc_id``, ``passages`` (array of start and end in words, end exclusive),
    ``repeated_words`` and ``also_in`` (another ``doc_id`` with one of the passages)."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    ends = F.min("doc").alias("a"), F.max("doc").alias("b")
    anchors = _anchors(docs, least_words - PREFIX + 1).groupBy("anchor").agg(*ends)
    windows = materialise(_windows(docs, least_words, hash_bitmap(anchors.where("a < b"), "anchor", BITMAP_BITS)), "windows")
    shared = materialise(windows.groupBy("window").agg(*ends, F.count("*").alias("n")).where("a < b"), "shared-windows")

    often = F.col("n") >= max(windows.count() * FREQUENT, 2)
    frequent = F.broadcast(shared.where(often).drop("n"))
    found = (windows.join(frequent, "window").unionByName(
        windows.join(frequent, "window", "left_anti").join(shared.where(~often).drop("n"), "window")))
    places = found.groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("places"),
                                      F.min(F.when(F.col("a") < F.col("doc"), F.col("a")).otherwise(F.col("b"))).alias("also_in"))
    # A passage starts and ends where the next window on that side doesn't touch.
    starts = F.expr(f"filter(places, (p, i) -> i = 0 or p > get(places, i - 1) + {least_words})")
    stops = F.expr(f"transform(filter(places, (p, i) -> i = size(places) - 1 or get(places, i + 1) > p + {least_words}), p -> p + {least_words})")
    return (places.select(F.col("doc").alias("doc_id"), F.arrays_zip(starts.alias("start"), stops.alias("stop"))
                          .cast("array<struct<start:int,stop:int>>").alias("passages"), "also_in")
            .select("doc_id", "passages", F.aggregate("passages", F.lit(0), lambda n, p: n + p["stop"] - p["start"]).alias("repeated_words"), "also_in"))


def documents_with_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share long passages with others, to find boilerplate and partial copies."""
    return repeated_passages(read(spark, base_dir, "documents"))
