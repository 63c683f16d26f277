"""Benchmark decontamination that also catches questions asked again with other values.

Texts are canonicalised into template tokens: numbers, the units behind them, and capitalised words
inside a sentence become typed placeholders; all else is the lower-cased word without outer
punctuation. Windows of template tokens from documents and benchmark items are joined on their
hash. Windows at the same distance belong together, and their placeholders must be filled
consistently: equal values in the item are equal values in the document. If they aren't, the windows
that keep the item's own values still count.

A line feed may end a sentence or just wrap it, so windows are read both ways. All windows are also
matched word for word, which finds copies that consist mostly of numbers or names.

Documents pass a fixed-size bitmap of the benchmark's window hashes before the join, so only
windows that may match are shuffled, however large the benchmark is.

Defined results: null or empty texts match nothing; an item shorter than a window is matched as a
whole if it has ``SHORTEST`` tokens or more, with ``SHORTEST_COPY`` or more only word for word, else never; repeated items each match; rows that share
a ``doc_id`` count as one document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.bitmaps import hash_bitmap, may_contain
from commitpulse.llm.tables import materialise, read
from commitpulse.llm.words import mix, span_hashes, split_words, text_chunks

WINDOW = 8
SHORTEST = 5
SHORTEST_COPY = 3
BITMAP_BITS = 1 << 24
# Words that count as a unit when they follow a number.
UNITS = ("mm cm m km inch inches feet foot yard yards mile miles mg g kg lb lbs ounce ounces ton tons ml l liter "
         "liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month "
         "months year years percent % degrees dollar dollars euro euros cent cents usd eur mph km/h").split()
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#&'()*,-./:;<=>?@[]^_`{|}~$+"))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:\""))
_UNIT_BYTES = np.frombuffer("".join(UNITS).encode(), np.uint8)
_UNIT_ENDS = np.cumsum([len(u) for u in UNITS])
_UNIT_HASHES = span_hashes(_UNIT_BYTES, _UNIT_ENDS - [len(u) for u in UNITS], _UNIT_ENDS, lower=True)
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))


def template_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of the texts: template hash if line feeds end sentences, template hash if they don't,
    own hash, and where each text's tokens begin."""
    w = split_words(texts)
    start, end, data = w.start.copy(), w.end.copy(), w.data
    for _ in range(4):
        start += (start < end) & _PUNCTUATION[data[np.minimum(start, len(data) - 1)]] if len(data) else 0
        end -= (start < end) & _PUNCTUATION[data[end - 1]] if len(data) else 0
    owner, filled = w.text_of_word(), start < end
    opens = np.ones(len(start), dtype=bool)  # first in its text or after the end of a sentence
    if len(start) > 1:
        opens[1:] = (owner[1:] != owner[:-1]) | _SENTENCE_END[data[w.end[:-1] - 1]]
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    on_new_line = opens.copy()
    on_new_line[1:] |= feeds[w.start[1:]] > feeds[w.end[:-1]]
    start, end, owner, opens, on_new_line = (x[filled] for x in (start, end, owner, opens, on_new_line))
    own = span_hashes(data, start, end, lower=True)
    first = data[start] if len(start) else np.empty(0, np.uint8)
    number = (first >= 48) & (first <= 57)
    after_number = np.zeros(len(own), dtype=bool)
    after_number[1:] = number[:-1] & (owner[1:] == owner[:-1])
    unit = after_number & np.isin(own, _UNIT_HASHES)
    template, wrapped = (np.where(number, NUMBER, np.where(unit, UNIT, np.where((first >= 65) & (first <= 90) & ~begins, NAME, own)))
                         for begins in (on_new_line, opens))
    return template, wrapped, own, np.searchsorted(owner, np.arange(len(texts) + 1))


def _windows(rows: DataFrame, key: str, lengths: list[int], bitmap: bytes | None) -> DataFrame:
    """id, at (token position), size, tokens (of the whole text), window (hash), slots (own hashes
    of its placeholders in order)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            template, wrapped, own, bounds = template_tokens(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            total = np.diff(bounds)
            readings = [(t, mix(t)) for t in (template, wrapped, own)]
            for size, (tokens, spread) in product(lengths, readings):
                n = max(len(own) - size + 1, 0)
                if tokens is template:
                    earlier = []
                if size < SHORTEST and tokens is not own:
                    continue
                window = np.zeros(n, dtype=np.uint64)
                for k in range(size):
                    window = window * np.uint64(0x9E3779B97F4A7C15) + spread[k:k + n]
                window = mix(window ^ np.uint64(size))
                keep = np.arange(n) + size <= bounds[owner[:n] + 1]
                for other in earlier:
                    keep &= window != other
                earlier.append(window)
                if bitmap is None and size < WINDOW:
                    keep &= total[owner[:n]] == size
                if bitmap is not None:
                    keep &= may_contain(bitmap, window)
                at = np.flatnonzero(keep)
                # Windows that are mostly placeholders say nothing about their text.
                is_slot = tokens <= NAME
                literal = size - np.array([is_slot[i:i + size].sum() for i in at], dtype=np.int64)
                at = at[literal >= (size + 1) // 2]
                slots = [own[i:i + size][is_slot[i:i + size]].view(np.int64) for i in at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[at])), pa.array(at - bounds[owner[at]], pa.int64()),
                     pa.array(np.full(len(at), size), pa.int64()), pa.array(total[owner[at]], pa.int64()),
                     pa.array(window[at].view(np.int64)), pa.array(slots, pa.list_(pa.int64()))],
                    ["id", "at", "size", "tokens", "window", "slots"])

    return rows.select(F.col(key).cast("long").alias("id"), "text").mapInArrow(
        run, "id long, at long, size long, tokens long, window long, slots array<long>")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, covered: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items whose templates match: ``doc_id``, ``item_id``,
    ``matched_tokens``, ``item_tokens`` and ``same_values`` (no placeholder was filled anew).

    A pair counts when consistent windows at one distance cover the share ``covered`` of the item's
    tokens, or two windows' length. Where placeholders conflict, only windows with equal values do."""
    short = _windows(benchmark, "item_id", list(range(SHORTEST_COPY, WINDOW + 1)), None)
    items = materialise(short, "benchmark-windows")
    lengths = sorted(r[0] for r in items.select("size").distinct().collect())
    found = materialise(_windows(docs, "doc_id", lengths, hash_bitmap(items, "window", BITMAP_BITS)), "document-windows")
    item = items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "size", "window",
                        F.col("tokens").alias("item_tokens"), F.col("slots").alias("item_slots"))
    matched = found.drop("tokens").join(item, ["window", "size"]).withColumn("offset", F.col("at") - F.col("item_at"))
    run = matched.groupBy(F.col("id").alias("doc_id"), "item_id", "item_tokens", "offset").agg(
        F.collect_set("item_at").alias("places"), F.collect_set(F.when(F.col("item_slots") == F.col("slots"), F.col("item_at"))).alias("equal"), F.max("size").alias("size"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("filled"))
    # Tokens covered by windows that start at the sorted places.
    consistent = F.size(F.array_distinct(F.col("filled.item_slots"))) == F.size("filled")
    places = F.array_sort(F.when(consistent, F.col("places")).otherwise(F.col("equal")))
    tokens = F.aggregate(places, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1000).cast("long").alias("last")),
                         lambda a, p: F.struct((a["sum"] + F.least(F.col("size"), p - a["last"])).alias("sum"), p.alias("last")),
                         lambda a: a["sum"])
    return (run.withColumn("matched_tokens", tokens)
            .where(F.col("matched_tokens") >= F.least(F.lit(2 * WINDOW), F.ceil(covered * F.col("item_tokens"))))
            .groupBy("doc_id", "item_id").agg(
                F.max("matched_tokens").alias("matched_tokens"), F.max("item_tokens").alias("item_tokens"),
                F.bool_and(F.forall("filled", lambda s: s["item_slots"] == s["slots"])).alias("same_values")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the same or other values, to keep test questions
    out of training."""
    return contaminated_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    leaks = materialise(contaminated_documents(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
