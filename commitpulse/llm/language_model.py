"""Language-model scores from a nested hierarchical Pitman-Yor model.

Each word is seated in the Pitman-Yor restaurant of the word before it. These restaurants share the word
restaurant as parent, whose new tables draw their word from a spelling model: a hierarchy of restaurants
over bytes, where the restaurant of each two-byte context shares the one of its last byte as parent, and
those share one root. A known word gets its own mass plus that of its spelling. All unknown words count
as one further word, with the mass that spelling leaves to them.

Seating is sampled by Gibbs sweeps: given the parent's probabilities, the customers of each word pair,
then of each word, are seated anew, and the tables are the parent's customers. Pairs and words are
sampled on the executors, from counts over all training text; only the byte restaurants, 2**24 counts at
most, are sampled in one place. The words' probabilities are averaged over the last samples.

A pair seen once has one table whatever is sampled, so such pairs follow from their words' counts. They are
kept only if a held-out text has them too or one of their words is rare.

A text's score is a sum over its words, as if no pair had been seen, and over what each seen pair gains.
The most frequent words and pairs, up to ``FREQUENT`` each, go to every task. All others are looked up by
their hash. Random draws depend on the pair or word and the sweep alone, so a task that runs again gives the
same result.

Defined results: A-Z is folded; a null or empty text has one token, its end; rows that share ``doc_id``
and text have equal scores; a null ``doc_id`` is in the training text; without training text, all
words are unknown."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.tables import materialise, read, temporary_tables
from commitpulse.llm.words import Words, mix, split_words, text_chunks

FREQUENT = 1 << 19         # words, and pairs, that go to every task at most
PART_TOKENS = 1 << 21      # tokens whose pairs are counted or looked up together
LOOKUPS = 2                # rounds in which pairs are looked up, each with its share of them
STRENGTH = 1.0
BYTE_DISCOUNT = 0.5
SWEEPS = 3                 # sweeps over the words; each one refits the spelling model, all but the last seat pairs
BYTE_SWEEPS = 8
AVERAGED = 4               # last samples whose predictive probabilities are averaged
COUNT_BYTES = 4 << 20      # text counted at once by a task
_END = np.uint64(0xE17A1465)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, keys: np.ndarray) -> np.ndarray:
    """Tables that ``customers`` of one dish each take, sampled one customer after another.

    ``pull`` is the weight with which a customer opens a table for the dish. Beyond 64 customers,
    several are seated at once with the same chances."""
    tables, i = np.minimum(customers, 1).astype(np.float64), 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        step = np.minimum(1 if i < 64 else i // 16, customers[active] - i)
        draw = (mix(keys[active] + np.uint64(i)) >> np.uint64(11)) / 2.0 ** 53
        chance = pull[active] / (pull[active] + np.maximum(i - discount * tables[active], 1e-9))
        tables[active] += np.floor(step * chance + draw)
        i += 1 if i < 64 else i // 16
        active = active[customers[active] > i]
    return tables


@dataclass
class Spelling:
    """Byte probabilities: of seen trigrams, and for others a weight by context times the bigram's."""

    codes: np.ndarray
    seen: np.ndarray
    unseen: np.ndarray
    pairs: np.ndarray

    def log10(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """log10 probability of each byte range as a word, its end included."""
        size = end - start
        first = np.concatenate([[0], np.cumsum(size + 1)])
        letters = np.zeros(first[-1] + 2, dtype=np.int64)  # two zeros ahead; a zero ends each word
        at = np.arange(first[-1]) - np.repeat(first[:-1], size + 1)
        inside = at < np.repeat(size, size + 1)
        letters[2:][inside] = np.maximum(data[(np.repeat(start, size + 1) + at)[inside]], 1)
        one, two = letters[1:-1], np.where(at > 0, letters[:-2], 0)
        code = (two << 16) | (one << 8) | letters[2:]
        place = np.minimum(np.searchsorted(self.codes, code), max(len(self.codes) - 1, 0))
        known = self.codes[place] == code if len(self.codes) else np.zeros(len(code), dtype=bool)
        chance = self.unseen[code >> 8] * self.pairs[code & 0xFFFF]
        chance[known] = self.seen[place[known]]
        return np.add.reduceat(np.log10(chance), first[:-1]) if len(size) else np.empty(0)


def fit_spelling(codes: np.ndarray, counts: np.ndarray) -> Spelling:
    """Sample the byte restaurants for sorted trigram ``codes`` and average their predictions."""
    d, k = BYTE_DISCOUNT, codes.astype(np.uint64)
    context, pair = codes >> 8, codes & 0xFFFF
    pairs = np.full((256, 256), 1 / 256)
    mean = [np.zeros(len(codes)), np.zeros(65536), np.zeros(65536)]
    total3 = np.bincount(context, counts, minlength=65536)
    tables3 = np.minimum(counts, 1)
    for sweep in range(BYTE_SWEEPS):
        opened = np.bincount(context, tables3, minlength=65536)
        tables3 = seat(counts, (STRENGTH + d * opened[context]) * pairs.ravel()[pair], d, mix(k + np.uint64(sweep << 32)))
        c2 = np.bincount(pair, tables3, minlength=65536)
        t2 = seat(c2, (STRENGTH + d) * pairs.ravel(), d, mix(np.arange(65536, dtype=np.uint64) + np.uint64(sweep << 33)))
        c2, t2 = c2.reshape(256, 256), t2.reshape(256, 256)
        c1 = t2.sum(axis=0)
        t1 = np.minimum(c1, 1)
        root = (c1 - d * t1 + (STRENGTH + d * t1.sum()) / 256) / (STRENGTH + c1.sum())
        pairs = (c2 - d * t2 + (STRENGTH + d * t2.sum(axis=1))[:, None] * root) / (STRENGTH + c2.sum(axis=1))[:, None]
        if sweep >= BYTE_SWEEPS - AVERAGED:
            weight = (STRENGTH + d * np.bincount(context, tables3, minlength=65536)) / (STRENGTH + total3)
            seen = (counts - d * tables3) / (STRENGTH + total3[context]) + weight[context] * pairs.ravel()[pair]
            for sums, x in zip(mean, (seen, weight, pairs.ravel()), strict=True):
                sums += x / AVERAGED
    return Spelling(codes, *mean)


def _held_out(ids: list) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in ids], dtype=bool)


def _lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def _count_words(docs: DataFrame) -> DataFrame:
    """word (hash), spelled (lower-cased bytes), n: counts over all training text; the end is a word
    without letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text", COUNT_BYTES):
            train = ~_held_out(rows.column(0).to_pylist())
            words = split_words(texts)
            of = np.flatnonzero(train[words.text_of_word()])
            found, first, count = np.unique(words.hash[of], return_index=True, return_counts=True)
            data, first = _lower(words.data).tobytes(), of[first]
            spelled = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, _END).view(np.int64)), pa.array([*spelled, b""], pa.binary()),
                 pa.array(np.append(count, train.sum()))], ["word", "spelled", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "word long, spelled binary, n long").groupBy("word", "spelled").agg(
        F.sum("n").alias("n")).where("n > 0")


def _word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before, the word itself and the text of each token; every text lies between two ends."""
    ends = words.bounds[1:]
    return (np.insert(words.hash, words.bounds[:-1], _END), np.insert(words.hash, ends, _END),
            np.repeat(np.arange(len(ends)), np.diff(words.bounds) + 1))


def _packed(part: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has values, with the bytes of its share of every column."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    packed = [pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer((cuts * x.itemsize).astype(np.int32)), pa.py_buffer(x[order].tobytes())])
              for x in columns.values()]
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *packed], ["part", *columns])
    return rows.filter(pa.array(np.diff(cuts) > 0))


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    return (key >> np.uint64(33)).astype(np.int64) % parts


def _unpacked(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ``known``, and whether it does."""
    place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return place, known[place] == keys if len(known) else np.zeros(len(keys), dtype=bool)


def _count_pairs(docs: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """before, word (hashes), n: counts over all training text of the word pairs that are seen again in any
    text or have a word that isn't ``frequent`` (sorted hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text", COUNT_BYTES):
            before, word, owner = _word_pairs(split_words(texts))
            key, first, which, seen = np.unique(_pair_key(before, word), return_index=True, return_inverse=True, return_counts=True)
            n = np.bincount(which, ~_held_out(rows.column(0).to_pylist())[owner], minlength=len(key))
            yield _packed(_part(key, parts), parts, before=before[first], word=word[first], n=n.astype(np.int32), seen=seen.astype(np.int32))

    def add(rows: pa.Table) -> pa.Table:
        before, word = (_unpacked(rows, c, np.uint64) for c in ("before", "word"))
        _, first, which = np.unique(_pair_key(before, word), return_index=True, return_inverse=True)
        n, seen = (np.bincount(which, _unpacked(rows, c, np.int32)).astype(np.int64) for c in ("n", "seen"))
        before, word = (x[first].view(np.int64) for x in (before, word))
        keep = (n > 0) & ((seen > 1) | ~_places(frequent, before)[1] | ~_places(frequent, word)[1])
        return pa.table({"before": before[keep], "word": word[keep], "n": n[keep]})

    return (docs.select("doc_id", "text").mapInArrow(run, "part int, before binary, word binary, n binary, seen binary")
            .groupBy("part").applyInArrow(add, "before long, word long, n long"))


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before ^ ((word << np.uint64(1)) | (word >> np.uint64(63)))


_PAIR_KEY = "before ^ (shiftleft(word, 1) | shiftrightunsigned(word, 63))"  # as in _pair_key


def _often(counts: DataFrame, total: int) -> int:
    """The smallest count that at most ``FREQUENT`` rows of ``counts`` reach."""
    most = max(math.ceil(total / FREQUENT), 1)
    reached = counts.where(F.col("n") >= most).count()
    for n, rows in sorted(counts.where(F.col("n") < most).groupBy("n").count().collect(), reverse=True):
        if (reached := reached + rows) > FREQUENT:
            break
        most = n
    return most


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)


def _with_tables(words: DataFrame, repeated: DataFrame) -> DataFrame:
    """word, spelled, n, customers (tables that serve the word after any other) and followers (tables in
    the restaurant of the words after it): its count, less what the ``repeated`` pairs share."""
    shared, none = F.expr("n - tables"), F.lit(0).cast("long")
    ends = F.explode(F.array(F.struct("word", shared.alias("customers"), none.alias("followers")),
                             F.struct(F.col("before").alias("word"), none.alias("customers"), shared.alias("followers"))))
    sums = (repeated.where("n > tables").select(ends.alias("e")).groupBy("e.word")
            .agg(F.sum("e.customers").alias("customers"), F.sum("e.followers").alias("followers")))
    less = lambda c: (F.col("n") - F.coalesce(c, none)).alias(c)
    return materialise(words.select("word", "spelled", "n").join(sums, "word", "left")
                       .select("word", "spelled", "n", less("customers"), less("followers")), "word-tables")


def _beside_words(pairs: DataFrame, before: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with the columns that ``before`` has for the word before and ``words`` for the word itself."""
    return pairs.join(words, "word").join(before.withColumnRenamed("word", "before"), "before")


def _seat_pairs(pairs: DataFrame, words: DataFrame, room: WordRestaurant, discount: float, sweep: int) -> DataFrame:
    """``pairs`` of two customers or more with new ``tables``."""
    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = room.sample(batch.column("spelled"), batch.column("word").to_numpy(), batch.column("customers").to_numpy(), sweep)[1]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found)], ["word", "chance"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word, n, followers, likely = (batch.column(c).to_numpy() for c in ("before", "word", "n", "followers", "chance"))
            key = mix(_pair_key(before.view(np.uint64), word.view(np.uint64)) + np.uint64((sweep + 1) << 40))
            tables = seat(n, (STRENGTH + discount * followers) * likely, discount, key)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("before", "word", "n")), pa.array(tables.astype(np.int64))],
                                             ["before", "word", "n", "tables"])

    beside = _beside_words(pairs.drop("tables"), words.select("word", "followers"), words.mapInArrow(chance, "word long, chance double"))
    return materialise(beside.mapInArrow(run, "before long, word long, n long, tables long"), "pair-tables", keep=sweep == SWEEPS - 2)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data, start and end of a binary column's values."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), ends[:-1], ends[1:]


@dataclass
class WordRestaurant:
    """What the words' probabilities need besides their own counts."""

    customers: float
    tables: float
    discount: float
    spelling: Spelling | None

    def opening(self) -> float:
        return STRENGTH + self.discount * self.tables

    def sample(self, column: pa.Array, word: np.ndarray, n: np.ndarray, sweep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each word in one sweep, its probability given them, and that of its spelling."""
        base = 10.0 ** self.spelling.log10(*_bytes(column))
        tables = seat(n, self.opening() * base, self.discount, mix(word.view(np.uint64) + np.uint64((sweep + 1) << 40)))
        return tables, (n - self.discount * tables + self.opening() * base) / (STRENGTH + self.customers), base


def _trigrams(words: DataFrame, room: WordRestaurant, sweep: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Byte trigrams over all tables of the words, and the number of tables."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("customers").to_numpy()
            tables = np.ones(len(n)) if room.spelling is None else room.sample(
                batch.column("spelled"), batch.column("word").to_numpy(), n, sweep)[0]
            data, start, end = _bytes(batch.column("spelled"))
            size = end - start + 1
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            place = np.repeat(start, size) + at
            letter = lambda back: np.where((at >= back) & (at - back < np.repeat(size - 1, size)),
                                           np.maximum(data[np.clip(place - back, 0, max(len(data) - 1, 0))], 1) if len(data) else 0, 0).astype(np.int64)
            codes, which = np.unique((letter(2) << 16) | (letter(1) << 8) | letter(0), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(codes, -1)), pa.array(np.append(
                np.bincount(which, np.repeat(tables, size)), tables.sum()))], ["code", "n"])

    rows = words.mapInArrow(run, "code long, n double").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    codes, counts = rows["code"].to_numpy(), rows["n"].to_numpy()
    return (codes[1:], counts[1:], counts[0]) if len(codes) else (codes, counts, 0.0)


def _scored_words(words: DataFrame, room: WordRestaurant, discount: float) -> DataFrame:
    """word, n, followers, chance (averaged over the last seatings), score (log10 of the chance and of the share that
    the word's followers leave to unseen pairs), and the probability of its spelling."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n, customers, followers = (batch.column(c).to_numpy() for c in ("word", "n", "customers", "followers"))
            samples = [room.sample(batch.column("spelled"), word, customers, SWEEPS + s) for s in range(AVERAGED)]
            chance = sum(s[1] for s in samples) / AVERAGED
            unseen = (STRENGTH + discount * followers) / (STRENGTH + n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), batch.column("followers"), pa.array(chance), pa.array(np.log10(chance * unseen)),
                 pa.array(samples[0][2].astype(np.float32))], ["word", "n", "followers", "chance", "score", "spelling"])

    return words.mapInArrow(run, "word long, n long, followers long, chance double, score double, spelling float")


def _text_keys(ids: pa.Array, words: Words) -> np.ndarray:
    """A hash of each text's ``doc_id`` and its words in order."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hash) * (2 * np.arange(len(words.hash), dtype=np.uint64) + np.uint64(1)))])
    first = words.bounds[:-1].astype(np.uint64)
    plain = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hash))])
    part = lambda s: s[words.bounds[1:]] - s[words.bounds[:-1]]
    own = mix(ids.cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64) + _END) + ids.is_null().to_numpy(zero_copy_only=False)
    return mix(mix(part(sums) - np.uint64(2) * first * part(plain)) ^ mix(own)).view(np.int64)


@dataclass
class Frequent:
    """The most frequent words and pairs, each sorted by hash, and what a pair seen once gains."""

    words: dict[str, np.ndarray]
    pairs: dict[str, np.ndarray]
    discount: float

    def gains(self, before: np.ndarray, word: np.ndarray, at: np.ndarray, known: np.ndarray, trained: np.ndarray) -> np.ndarray:
        """What each pair gains; one that isn't frequent counts as seen once in training text and as unseen
        elsewhere, and as unseen if one of its words isn't frequent. ``at`` and ``known`` are the words' places."""
        place, hit = _places(self.pairs["pair"], _pair_key(before, word).view(np.int64))
        gain = np.zeros(len(word))
        gain[hit] = self.pairs["gain"][place[hit]]
        once = np.flatnonzero(~hit & trained & known & np.roll(known, 1))  # the word before is the last token, as an end precedes each text
        shared = (STRENGTH + self.discount * self.words["followers"][at[once - 1]]) * self.words["chance"][at[once]]
        gain[once] = np.log10(1 + (1 - self.discount) / shared)
        return gain


def _sorted_columns(table: pa.Table, key: str) -> dict[str, np.ndarray]:
    order = np.argsort(table[key].to_numpy())
    return {c: table[c].to_numpy()[order] for c in table.column_names}


def _pair_changes(docs: DataFrame, gains: DataFrame, frequent: np.ndarray, parts: int, turn: int) -> DataFrame:
    """text_key, score: what the pairs of ``gains`` (pair, gain, change) add to each text's score, for the parts of
    one ``turn``. Held-out texts have the whole gain, others its ``change`` against that of a pair seen once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text", COUNT_BYTES):
            words = split_words(texts)
            before, word, owner = _word_pairs(words)
            key = _pair_key(before, word)
            part = _part(key, parts)
            of = np.flatnonzero(part % LOOKUPS == turn)
            of = of[~_places(frequent, key[of].view(np.int64))[1]]
            yield _packed(part[of], parts, pair=key[of], text=_text_keys(rows.column(0), words)[owner[of]],
                          held_out=_held_out(rows.column(0).to_pylist())[owner[of]])

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = _sorted_columns(known.select(["pair", "gain", "change"]), "pair")
        place, hit = _places(known["pair"], _unpacked(asked, "pair", np.int64))
        place, held_out = place[hit], _unpacked(asked, "held_out", np.bool_)[hit]
        text, which = np.unique(_unpacked(asked, "text", np.int64)[hit], return_inverse=True)
        added = np.where(held_out, known["gain"][place], known["change"][place])
        return pa.table({"text_key": text, "score": np.bincount(which, added, minlength=len(text)).astype(np.float64)})

    part = F.expr(f"int(shiftrightunsigned(pair, 33) % {parts})")  # as in _part
    known = gains.withColumn("part", part).where(F.col("part") % LOOKUPS == turn)
    asked = docs.select("doc_id", "text").mapInArrow(run, "part int, pair binary, text binary, held_out binary")
    return asked.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(look_up, "text_key long, score double")


def _document_parts(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """For each document a row with its frequent words and the gains of its pairs summed up (rows is 1, word is the
    text's key), and one row for each other word (rows is 0): doc_id, text_key, word, rows, n, n_known, base, score."""
    known, score = frequent.words["word"], frequent.words["score"]
    base = np.log10(frequent.words["n"] + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            ids = rows.column(0)
            words = split_words(texts)
            n, text_key = len(texts), _text_keys(ids, words)
            before, word, owner = _word_pairs(words)
            hashes = word.view(np.int64)
            place, hit = _places(known, hashes)
            gain = frequent.gains(before, word, place, hit, ~_held_out(ids.to_pylist())[owner])
            total = lambda x: np.bincount(owner[hit], x[place[hit]], minlength=n)
            yield _parts(ids, text_key, text_key, 1, np.bincount(owner, minlength=n), np.bincount(owner[hit], minlength=n),
                         total(base), total(score) + np.bincount(owner, gain, minlength=n))
            rest = np.flatnonzero(~hit)
            _, at, times = np.unique(mix(hashes[rest].view(np.uint64) ^ mix(owner[rest].astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
            at = rest[at]
            none = np.zeros(len(at))
            yield _parts(ids.take(pa.array(owner[at])), text_key[owner[at]], hashes[at], 0, times, none, none, none)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, text_key long, word long, rows int, n int, n_known int, base double, score double")


def _parts(ids: pa.Array, text_key: np.ndarray, word: np.ndarray, rows: int, n: np.ndarray, n_known: np.ndarray, base: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(text_key), pa.array(word, pa.int64()), pa.array(np.full(len(word), rows, np.int32)), pa.array(n.astype(np.int32)), pa.array(n_known.astype(np.int32)),
         pa.array(base), pa.array(score)], ["doc_id", "text_key", "word", "rows", "n", "n_known", "base", "score"])


def _seated(counts: DataFrame, repeated: DataFrame, total: int, kinds: int) -> tuple[DataFrame, DataFrame, WordRestaurant, float]:
    """Sample all restaurants: scored words, the ``repeated`` pairs with their last tables, the word
    restaurant and the discount of pairs."""
    with temporary_tables(counts.sparkSession):
        again, twice = repeated.agg(F.sum("n"), F.count_if(F.col("n") == 2)).first()
        discount = _discount(total - (again or 0), twice)
        words = _with_tables(counts, repeated)
        room = WordRestaurant(0, kinds, 0, None)
        for sweep in range(SWEEPS):
            customers, *few = words.agg(F.sum("customers"), *[F.count_if(F.col("customers") == n) for n in (1, 2)]).first()
            room.customers, room.discount = customers or 0, _discount(*few)
            codes, tables, room.tables = _trigrams(words, room, sweep)
            room.spelling = fit_spelling(codes, tables)
            if sweep < SWEEPS - 1:
                repeated = _seat_pairs(repeated, words, room, discount, sweep)
                words = _with_tables(counts, repeated)
        return materialise(_scored_words(words, room, discount), "word-scores", keep=True), repeated, room, discount


def _gains(pairs: DataFrame, scored: DataFrame, often: int, discount: float) -> DataFrame:
    """pair (its key), n, gain (log10 of what the pair adds to its word's chance) and change (the gain less that
    of a pair seen once, which texts count for two frequent words)."""
    common = lambda name: (F.col("n") >= often).alias(name)
    shared = (STRENGTH + discount * F.col("followers")) * F.col("chance")
    beside = _beside_words(pairs, scored.select("word", "followers", common("first")), scored.select("word", "chance", common("second")))
    once = F.when(F.col("first") & F.col("second"), F.log10(1 + (1 - discount) / shared)).otherwise(0.0)
    return (beside.select(F.expr(_PAIR_KEY).alias("pair"), "n", F.log10(1 + (F.col("n") - discount * F.col("tables")) / shared).alias("gain"), once.alias("once"))
            .select("pair", "n", "gain", (F.col("gain") - F.col("once")).alias("change")))


def score_documents(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (the model's
    log10 probability of the text).

    Documents whose CRC-32 of the id leaves 2 modulo 7 are held out of training."""
    spark = docs.sparkSession
    with temporary_tables(spark):
        with temporary_tables(spark):
            counts = materialise(_count_words(docs), "word-counts")
            total, kinds = counts.agg(F.sum("n"), F.count("*")).first()
            total = total or 0
            parts = max(math.ceil(total / PART_TOKENS), 64)
            often = _often(counts, total)
            known = np.sort(counts.where(F.col("n") >= often).select("word").toArrow()["word"].to_numpy())
            pairs = materialise(_count_pairs(docs, known, parts), "pair-counts").withColumn("tables", F.lit(1).cast("long"))
            scored, repeated, room, discount = _seated(counts, pairs.where("n > 1"), total, kinds)
            gains = materialise(_gains(pairs.where("n = 1").unionByName(repeated), scored, often, discount), "pair-gains", keep=True)
            left = max(1 - (scored.agg(F.sum("spelling")).first()[0] or 0), 1e-9)
            words = scored.where(F.col("n") >= often).drop("spelling").toArrow()
            rare = materialise(scored.where(F.col("n") < often).select("word", F.col("n").alias("c"), F.col("score").alias("own")), "rare-words", keep=True)
        rare = materialise(rare, "rare-words", keep=True)
        pairs_often = _often(gains, total)
        frequent = Frequent(_sorted_columns(words, "word"), _sorted_columns(
            gains.where(F.col("n") >= pairs_often).select("pair", "gain").toArrow(), "pair"), discount)
        others = gains.where(F.col("n") < pairs_often)
        changes = [materialise(_pair_changes(docs, others, frequent.pairs["pair"], parts, turn), "pair-changes", keep=True)
                   for turn in range(LOOKUPS)]
    unknown = float(np.log10(room.opening() * left / (STRENGTH + room.customers)))
    gained = reduce(DataFrame.unionByName, changes).select(
        F.lit(None).cast("long").alias("doc_id"), "text_key", *[F.lit(0).alias(c) for c in ("rows", "n", "n_known")], F.lit(0.0).alias("base"), "score")
    parts = _document_parts(docs, frequent)
    # The documents' own rows take part in the join, where they match no word: the texts are then read once.
    whole, seen = F.col("rows") == 1, F.col("c").isNotNull()
    joined = parts.join(rare.withColumn("rows", F.lit(0)), ["word", "rows"], "left").select(
        "doc_id", "text_key", "rows", F.when(whole, F.col("n")).otherwise(0).alias("n"),
        F.when(seen, F.col("n")).otherwise(F.col("n_known")).alias("n_known"),
        F.when(seen, F.col("n") * F.log10(F.col("c") + 1.0)).otherwise(F.col("base")).alias("base"),
        F.when(whole, F.col("score")).otherwise(F.col("n") * F.coalesce("own", F.lit(unknown))).alias("score"))
    per = joined.unionByName(gained).groupBy("text_key").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("rows", "n", "n_known", "base", "score")])
    smoothing = float(np.log10(total + kinds + 1))
    share = lambda c: F.expr(f"{c} div rows")
    return per.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False)).alias("held_out"),
                      share("n").alias("n_tokens"), share("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                      (F.col("base") / F.col("rows") - share("n") * smoothing).alias("base_score"),
                      (F.col("score") / F.col("rows")).alias("score"),
                      F.explode(F.expr("sequence(1, int(rows))")).alias("copy")).drop("copy")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is, to find texts unlike the rest of the corpus."""
    return score_documents(read(spark, base_dir, "documents"))
