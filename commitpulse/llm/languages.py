"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits. One binary classifier per bit weighs the n-grams of
a text between the languages with +1 and those with -1 there; the language whose codeword has the
least summed logistic loss against all answers is chosen, so that some wrong bits do no harm. Where
a second codeword is nearly as close, the text is flagged as ambiguous.

N-grams are runs of three and four bytes of the text in lower case, with everything in ASCII other
than letters read as a space. Texts that are null or have no letter are ``und``, and so is every text
when there was nothing to learn from."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.tables import read
from commitpulse.llm.words import text_chunks

SLOT_BITS = 15
CHUNK_BYTES = 1 << 19
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_NORMAL = np.arange(256, dtype=np.uint32)
_NORMAL[65:91] += 32
_NORMAL[:128][~_LETTER[:128]] = 32


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 bits per language, far apart from each other.

    Up to six languages have every way to part them in two; more have 10 log2(languages) random
    bits, the draw with the largest least distance of 50."""
    if languages < 2:
        return np.ones((languages, 1), dtype=np.int8)
    if languages <= 6:
        rest = itertools.product((1, -1), repeat=languages - 1)
        return np.array([(1, *bits) for bits in rest if -1 in bits], dtype=np.int8).T
    rng, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(50):
        code = rng.choice(np.array([1, -1], dtype=np.int8), (languages, math.ceil(10 * math.log2(languages))))
        code = code[:, np.abs(code.sum(axis=0, dtype=int)) < languages]
        same = code.astype(int) @ code.T
        np.fill_diagonal(same, -code.shape[1])
        least = (code.shape[1] - same.max()) // 2
        if least > widest:
            best, widest = code, least
    return best


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash slots of all n-grams, the text each belongs to, and whether a text has a letter."""
    raw = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[raw[0]:raw[-1]]
    sizes = np.diff(raw)
    text = np.repeat(np.arange(len(texts)), sizes)
    letters = np.zeros(len(texts), dtype=bool)
    letters[text[_LETTER[data]]] = True
    for i in np.flatnonzero(~letters & (sizes > 0)):
        letters[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    x = _NORMAL[data]
    slots, owner = [], []
    for n in (3, 4):
        size = max(len(x) - n + 1, 0)
        code = np.full(size, n, dtype=np.uint32)
        blank = np.ones(size, dtype=bool)
        for k in range(n):
            code = (code ^ x[k:k + size]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
            blank &= x[k:k + size] == 32
        inside = (text[:size] == text[n - 1:n - 1 + size]) & ~blank
        slots.append((code >> np.uint32(32 - SLOT_BITS))[inside])
        owner.append(text[:size][inside])
    return np.concatenate(slots), np.concatenate(owner), letters


@dataclass
class LanguageModel:
    """Languages, their codewords and the n-gram weights of each bit's classifier."""

    languages: list[str]
    codes: np.ndarray       # languages x bits
    weights: np.ndarray     # slots x bits

    def losses(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Loss of each text against each codeword, and whether the text has a letter."""
        slots, owner, letters = ngram_slots(texts)
        order = np.argsort(owner, kind="stable")
        slots, n = slots[order], np.bincount(owner, minlength=len(texts))
        total = np.zeros((len(texts), self.codes.shape[1]))
        if len(slots):
            used = np.flatnonzero(n)
            total[used] = np.add.reduceat(self.weights[slots], (np.cumsum(n) - n)[used], axis=0)
        # Neighbouring n-grams overlap, so evidence grows slower than their number.
        answer = total / np.sqrt(np.maximum(n, 1))[:, None]
        return np.logaddexp(0, -answer[:, None, :] * self.codes[None]).sum(axis=2), letters


def learn_languages(labelled: DataFrame, per_language: int = 20_000, max_languages: int = 200) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), about ``per_language`` documents of each of the
    ``max_languages`` most frequent languages at most; which ones depends on the doc_id's hash alone."""
    sizes = (labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)).collect()
    languages = sorted(row.lang for row in sizes)
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((1 << SLOT_BITS, 1), dtype=np.float32))
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row.lang, min(1.0, per_language / row["count"]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    number = {name: i for i, name in enumerate(languages)}

    def count(batches):
        counts = np.zeros((len(languages), 1 << SLOT_BITS), dtype=np.int64)
        for batch, texts in text_chunks(batches, "text", CHUNK_BYTES):
            slots, owner, _ = ngram_slots(texts)
            language = np.array([number[x] for x in batch.column("lang").to_pylist()])[owner]
            counts += np.bincount(language << SLOT_BITS | slots, minlength=counts.size).reshape(counts.shape)
        language, slot = np.nonzero(counts)
        yield pa.record_batch({"language": pa.array(language, pa.int32()), "slot": pa.array(slot, pa.int32()),
                               "n": pa.array(counts[language, slot])})

    # At most languages x slots rows reach the driver.
    table = (labelled.where(draw < F.element_at(share, F.col("lang"))).select("text", "lang")
             .mapInArrow(count, "language int, slot int, n long").groupBy("language", "slot").agg(F.sum("n").alias("n"))).toArrow()
    counts = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    counts[table["language"].to_numpy(), table["slot"].to_numpy()] += table["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    plus, minus = (codes > 0).astype(float), (codes < 0).astype(float)
    mean = [shares.T @ side / np.maximum(side.sum(axis=0), 1) for side in (plus, minus)]
    weights = np.log(np.maximum(mean[0], 1e-12)) - np.log(np.maximum(mean[1], 1e-12))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def predict_languages(documents: DataFrame, model: LanguageModel, ambiguous_below: float = 0.5) -> DataFrame:
    """``documents`` (doc_id, text and a boolean held_out) with lang_pred, score and ambiguous.

    The score is the share by which the chosen codeword's loss lies below the next one's: near 0
    where two fit alike, near 1 where only one does; 1 with a single language and 0 for ``und``."""
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def predict(batches):
        for batch, texts in text_chunks(batches, "text", CHUNK_BYTES):
            loss, letters = model.losses(texts) if model.languages else (np.zeros((len(texts), 1)), np.zeros(len(texts), dtype=bool))
            best = np.where(letters, loss.argmin(axis=1), len(model.languages))
            ranked = np.sort(loss, axis=1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-300) if loss.shape[1] > 1 else np.ones(len(texts))
            score = np.where(letters, np.clip(score, 0, 1), 0.0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                   "lang_pred": names.take(pa.array(best)), "score": pa.array(score),
                                   "ambiguous": pa.array(score < ambiguous_below)})

    return (documents.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string"))
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all ``documents``, learnt from the labels of four fifths of them.

    A document without a doc_id is held out."""
    documents = read(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    marked = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(marked.where(~F.col("held_out") & F.col("lang").isNotNull()))
    return predict_languages(marked, model)
