"""Phrases whose words occur together more often than their parts let expect, per language.

Every phrase starts a suffix: the words from one position on, up to the longest phrase's length. The
suffixes go to ranges of leading words, so that equal beginnings meet in one task, and each
range is sorted by a multikey three-way quicksort of suffix pointers: the part equal to the pivot is
one beginning and its size the count, and parts too small to hold a frequent phrase are left
unsorted. The ranges are cut at sampled suffixes and have about the same size, however common a
word, pair or longer phrase is. Only the beginnings of a range's first and last suffix can go on in a
neighbour; their counts are added up afterwards.

Texts are lower-cased in A-Z and cut into pieces at ``.,;:!?`` and line breaks, and pieces into words
at spaces and tabs. A null text is empty; a null language counts as ``und``. Words are compared by
64-bit hashes together with their language."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitpulse.llm.tables import materialise, read
from commitpulse.llm.words import mix, split_words, text_chunks

# Suffixes in a range (32 bytes each for phrases of four words).
RANGE_SUFFIXES = 1 << 19
# Bits of the filter of frequent words: 16 a word up to this many (32 MB); beyond it, more rare words pass.
FILTER_BITS = 28
CHUNK_BYTES = 1 << 21

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[list(b" \t")] = False
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


def _language_hash(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


class _Pieces:
    """Words of a chunk of texts with their ids; ``goes_on[i]`` says that word i+1 is in word i's piece."""

    def __init__(self, batch: pa.RecordBatch, texts: pa.Array):
        self.words = split_words(texts, in_word=_IN_WORD)
        langs = batch.column("lang").fill_null("und").dictionary_encode()
        self.languages = langs.dictionary.to_pylist()
        self.language = langs.indices.to_numpy(zero_copy_only=False)[self.words.text_of_word()]
        salt = np.array([_language_hash(name) for name in self.languages], dtype=np.uint64)
        # 0 stands for the end of a piece.
        self.id = np.maximum(mix(self.words.hash + salt[self.language]), np.uint64(1))
        ends = np.concatenate([[0], np.cumsum(_ENDS_PIECE[self.words.data])])
        self.goes_on = np.zeros(len(self.id), dtype=bool)
        self.goes_on[:-1] = ends[self.words.end[:-1]] == ends[self.words.start[1:]]
        last = self.words.bounds[1:][np.diff(self.words.bounds) > 0] - 1
        self.goes_on[last] = False

    def text_of(self, word: np.ndarray) -> pa.Array:
        """The lower-cased words with these numbers."""
        start, size = self.words.start[word], (self.words.end - self.words.start)[word]
        offsets = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        data = _TO_LOWER[self.words.data[place]]
        return pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Pieces]:
    for batch, texts in text_chunks(batches, "text", CHUNK_BYTES):
        yield _Pieces(batch, texts)


def word_counts(texts: DataFrame, least: int) -> DataFrame:
    """Words with ``least`` occurrences or more: id, lang, word, n; and under id 0 all words of a language."""
    def count(batches):
        for p in _pieces(batches):
            ids, first, n = np.unique(p.id, return_index=True, return_counts=True)
            every = np.bincount(p.language, minlength=len(p.languages))
            names = pa.array(p.languages, pa.string())
            words = pa.concat_arrays([p.text_of(first), pa.nulls(len(every), pa.string())])
            yield pa.record_batch({
                "id": pa.array(np.concatenate([ids.view(np.int64), np.zeros(len(every), np.int64)])),
                "lang": names.take(pa.array(np.concatenate([p.language[first], np.arange(len(every))]))),
                "word": words, "n": pa.array(np.concatenate([n, every]), pa.int64())})

    return (texts.mapInArrow(count, "id long, lang string, word string, n long").groupBy("id", "lang", "word")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("id") == 0)))


def frequency_filter(words: DataFrame, count: int) -> np.ndarray:
    """Bits set at the leading bits of the ids of ``words``, as 64-bit numbers."""
    bits = min(FILTER_BITS, max(10, (16 * count).bit_length()))
    slot = F.shiftrightunsigned("id", 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    rows = (words.select(F.shiftright(slot, 6).alias("place"), one.alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits"))).toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.uint64)
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _suffixes(p: _Pieces, frequent: np.ndarray, longest: int) -> np.ndarray:
    """Up to ``longest`` ids from each word on, cut at the first rare word, as fixed-length bytes in
    sort order; suffixes of one word are left out."""
    slot = p.id >> np.uint64(64 - (len(frequent) * 64).bit_length() + 1)
    kept = (frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    n = len(p.id)
    link = np.zeros(n, dtype=bool)
    link[:-1] = p.goes_on[:-1] & kept[:-1] & kept[1:]
    at = np.flatnonzero(link)
    keys = np.zeros((len(at), longest), dtype=">u8")
    keys[:, 0] = p.id[at]
    alive = np.arange(len(at))
    for k in range(1, longest):
        alive = alive[link[at[alive] + k - 1]]
        keys[alive, k] = p.id[at[alive] + k]
    return keys.view(f"S{8 * longest}").ravel()


def range_cuts(texts: DataFrame, frequent: np.ndarray, longest: int, words: int) -> np.ndarray:
    """Suffixes that cut all suffixes into ranges of about RANGE_SUFFIXES, from a sample of the texts."""
    ranges = -(-words // RANGE_SUFFIXES)
    if ranges < 2:
        return np.zeros(0, dtype=f"S{8 * longest}")

    def sample(batches):
        for p in _pieces(batches):
            keys = _suffixes(p, frequent, longest)
            yield pa.record_batch({"suffix": pa.array([k.tobytes() for k in keys.view(f"V{8 * longest}")], pa.binary())})

    share = min(1.0, max(100_000, 200 * ranges) / words)
    drawn = texts.where(F.rand(11) < share).mapInArrow(sample, "suffix binary")
    cuts = (drawn.repartitionByRange(ranges, "suffix").groupBy(F.spark_partition_id())
            .agg(F.min("suffix").alias("suffix")).collect())
    return np.sort(np.array([row.suffix for row in cuts], dtype=f"S{8 * longest}"))[1:]


def frequent_beginnings(keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Beginnings of two words or more that ``least`` rows of ``keys`` share, padded with 0, and
    their counts, by a three-way quicksort that partitions all its open parts at once."""
    found, counts = [np.zeros((0, keys.shape[1]), dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    pointer, size, depth = np.arange(len(keys)), np.array([len(keys)]), np.array([0])
    while len(pointer):
        part = np.repeat(np.arange(len(size)), size)
        value = keys[pointer, depth[part]]
        middle = np.cumsum(size) - size + size // 2
        pivot, example = value[middle], pointer[middle]
        order = (value >= pivot[part]).astype(np.int8) + (value > pivot[part])
        parts = []
        for side, deeper in ((0, 0), (1, 1), (2, 0)):
            inside = order == side
            n = np.bincount(part[inside], minlength=len(size))
            kept = n >= least
            if deeper:
                kept &= pivot != 0
                whole = kept & (depth > 0)
                begins = keys[example[whole]]
                begins[np.arange(keys.shape[1]) > depth[whole][:, None]] = 0
                found.append(begins)
                counts.append(n[whole])
                kept &= depth < keys.shape[1] - 1
            parts.append((pointer[inside & kept[part]], n[kept], depth[kept] + deeper))
        pointer, size, depth = (np.concatenate(x) for x in zip(*parts, strict=True))
    return np.concatenate(found), np.concatenate(counts)


def _at_the_edges(keys: np.ndarray, least: int) -> dict[tuple[int, ...], int]:
    """Beginnings of the first and the last row in sort order that fewer than ``least`` rows share."""
    out = {}
    for end in (np.min, np.max):
        rows = np.arange(len(keys))
        for k in range(keys.shape[1]):
            value = keys[rows, k]
            rows = rows[value == end(value)]
            begin = keys[rows[0]].tolist()[:k + 1]
            if k and begin[-1] and len(rows) < least:
                out[tuple(begin + [0] * (keys.shape[1] - k - 1))] = len(rows)
    return out


def phrase_counts(texts: DataFrame, words: DataFrame, total: int, least: int, longest: int) -> DataFrame:
    """Phrases of 2 to ``longest`` words with ``least`` occurrences or more: ids (array<long>), n."""
    frequent = frequency_filter(words, words.count())
    cuts = range_cuts(texts, frequent, longest, total)

    def route(batches):
        for p in _pieces(batches):
            keys = _suffixes(p, frequent, longest)
            low, high = np.searchsorted(cuts, keys, "left"), np.searchsorted(cuts, keys, "right")
            # A suffix so common that it is cut off several times may go to any of these ranges.
            place = low + np.arange(len(keys)) % (high - low + 1)
            order = np.argsort(place, kind="stable")
            rows = keys[order].view(">u8").reshape(-1, longest)
            used, start = np.unique(place[order], return_index=True)
            # Word by word, as equal words near each other compress well.
            blocks = [rows[a:b].T.tobytes() for a, b in zip(start, [*start[1:], len(rows)], strict=True)]
            yield pa.record_batch({"place": pa.array(used, pa.int32()), "suffixes": pa.array(blocks, pa.binary())})

    def count(group: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(x.as_buffer(), dtype=">u8").reshape(longest, -1).T for x in group["suffixes"]]
        keys = np.concatenate(blocks).astype(np.uint64)
        begins, n = frequent_beginnings(keys, least)
        edges = _at_the_edges(keys, least)
        begins = np.concatenate([begins, np.array(list(edges), dtype=np.uint64).reshape(-1, longest)])
        offsets = np.arange(len(begins) + 1, dtype=np.int32) * longest
        return pa.table({"ids": pa.ListArray.from_arrays(offsets, pa.array(begins.view(np.int64).ravel())),
                         "n": pa.array(np.concatenate([n, np.array(list(edges.values()), dtype=np.int64)]))})

    counted = texts.mapInArrow(route, "place int, suffixes binary").groupBy("place").applyInArrow(count, "ids array<long>, n long")
    return (counted.groupBy("ids").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(F.filter("ids", lambda x: x != 0).alias("ids"), "n"))


def scored_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut: ids, a (its count), l and r (the counts of the two sides) and
    score = floor(2000000 * a / (l + r)); the earliest cut among equal scores."""
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))
    cut = F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")
    cuts = (phrases.select("ids", F.col("n").alias("a"), cut)
            .select("*", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("tail"))
            .join(counts.select(F.col("ids").alias("head"), F.col("n").alias("l")), "head")
            .join(counts.select(F.col("ids").alias("tail"), F.col("n").alias("r")), "tail"))
    exact = "CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "a", "l", "r")).alias("cut")
    return cuts.groupBy("ids").agg(weakest).select("ids", "cut.a", "cut.l", "cut.r", "cut.score")


def without_fragments(scored: DataFrame, longest: int, cover_percent: int) -> DataFrame:
    """Drop phrases that occur mostly inside one longer phrase."""
    spans = [F.slice("ids", start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    size_of = [size for size in range(2, longest) for _ in range(1, longest - size + 2)]
    inner = F.array(*[F.when((F.size(span) == size) & (F.size("ids") > size), span)
                      for span, size in zip(spans, size_of, strict=True)])
    inside = (scored.select(F.explode(inner).alias("part"), F.col("a").alias("whole")).where("part IS NOT NULL")
              .groupBy("part").agg(F.max("whole").alias("whole")))
    mostly = F.expr(f"CAST(whole AS DECIMAL(20,0)) * 100 >= CAST(a AS DECIMAL(20,0)) * {int(cover_percent)}")
    return scored.join(inside, (F.col("ids") == F.col("part")) & mostly, "left_anti")


def mine_phrases(documents: DataFrame, least: int = 30, longest: int = 4, cover_percent: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (text, lang).

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score."""
    texts = documents.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counted = materialise(word_counts(texts, least), "word-counts")
    words, totals = counted.where("id <> 0"), counted.where("id = 0").select("lang", "n")
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = materialise(phrase_counts(texts, words, total, least, longest), "phrase-counts")
    kept = without_fragments(scored_phrases(phrases, words), longest, cover_percent)
    by_score = [F.desc("score"), F.desc("a")]
    named = (kept.join(words.select(F.col("id").alias("first"), "lang"), F.col("ids")[0] == F.col("first"))
             .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("place") <= top))
    spelled = (named.select("ids", "lang", "a", "l", "r", "score", F.posexplode("ids").alias("pos", "id"))
               .join(words.select("id", "word"), "id").groupBy("ids", "lang", "a", "l", "r", "score")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(*by_score, "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` table."""
    return mine_phrases(read(spark, base_dir, "documents"))
