"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule rejects a document when one text measure exceeds a cutoff. Cutoffs are chosen per
stratum (language, by default) from labelled documents. A quarter of the good ones sets a sequence of
steps, each of which tightens all rules together. The others test it: from the loosest step on, one is
accepted while an exact binomial test shows that the share of good documents that any rule rejects is
below the limit. The order is fixed before the test, so the choice among steps costs no extra error, and
the error level is divided over the strata only (Bonferroni). Of the accepted steps, the one that rejects
most bad documents net of good ones is used. A stratum with too few labels gets no cutoff and loses
nothing.

Defined results: a null or empty text has no words and all measures 0; null strata form one
stratum of their own; null labels are ignored; a document with several labels counts once per label;
an empty label table yields no cutoffs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitpulse.llm.tables import free_name, materialise, read
from commitpulse.llm.words import mix, per_text, shingles, span_hashes, split_words, text_chunks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
BINS = 400
# Steps of a sequence: bins between a cutoff and the highest good document, then shares of good ones above it.
MARGINS = (256, 128, 64, 32, 16, 8, 4, 2, 1)
SHARES = tuple(k / 400 for k in range(21))
# Measure of each rule, in 0..1, over a struct of the counts.
RULES = {
    "symbols": lambda c: c.n_symbols / F.greatest(c.word_chars, F.lit(1)),
    "repeated_lines": lambda c: c.n_dup_lines / F.greatest(c.n_lines, F.lit(1)),
    "repeated_words": lambda c: c.n_repeat_words / F.greatest(c.n_words, F.lit(1)),
    "long_words": lambda c: c.word_chars / F.greatest(c.n_words, F.lit(1)) / 40,
    "short_words": lambda c: F.when(c.n_words > 0, 1 / F.greatest(c.word_chars / c.n_words, F.lit(1))),
    "few_words": lambda c: 1 / F.sqrt(1.0 + c.n_words),
}
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of several owners: which ones occur twice or more in their owner, and which are
    an owner's first of their kind."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), dtype=bool)
    is_first[first] = True
    return count[which] > 1, is_first


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a large-string array without nulls."""
    w = split_words(texts, lower=False)
    n, owner = len(texts), w.text_of_word()
    in_word = np.zeros(len(w.data) + 1, dtype=np.int8)
    in_word[w.start] += 1
    np.subtract.at(in_word, w.end, 1)
    lead = (w.data & 0xC0) != 0x80
    grams, whole = shingles(w, 3)
    again = np.zeros(len(owner) + 2, dtype=bool)
    again[:len(owner)][whole] = _repeats(owner[whole], grams[whole])[0]
    covered = again[:-2].copy()
    covered[1:] |= again[:-2][:-1]
    covered[2:] |= again[:-2][:-2]
    # Lines: from each text's start or the byte after a line feed, up to the next one.
    feeds = np.flatnonzero(w.data == 10)
    starts = np.sort(np.concatenate([w.offsets[:-1], feeds + 1]), kind="stable")
    line_text = np.sort(np.concatenate(
        [np.arange(n), np.searchsorted(w.offsets, feeds, side="right") - 1]), kind="stable")
    ends = np.minimum(np.append(starts[1:], len(w.data)), w.offsets[line_text + 1])
    ends -= (ends > starts) & (w.data[np.maximum(ends - 1, 0)] == 10) if len(w.data) else 0
    wordy = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends, line_text = starts[wordy], ends[wordy], line_text[wordy]
    _, new_line = _repeats(line_text, span_hashes(w.data, starts, ends, lower=False))
    per = lambda of, keep: np.bincount(of[keep], minlength=n).astype(np.int64)
    return {
        "n_words": np.diff(w.bounds),
        "word_chars": per_text(w, lead & (np.cumsum(in_word[:-1]) > 0)),
        "n_symbols": per_text(w, _IS_SYMBOL[w.data]),
        "n_lines": per(line_text, np.ones(len(starts), dtype=bool)),
        "n_dup_lines": per(line_text, ~new_line),
        "n_repeat_words": per(owner, covered),
    }


def with_counts(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of the text counts, and that column's name."""
    name = free_name(docs, "text_counts")
    kind = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text_col):
            found = count_text(texts)
            struct = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], COUNTS)
            yield pa.RecordBatch.from_arrays([*rows.columns, struct], [*rows.schema.names, name])

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, T.StructField(name, kind)])), name


def _bins(counts: str) -> F.Column:
    """Each rule's measure as a whole number of steps from 0 to ``BINS``."""
    struct = type("Counts", (), {c: F.col(f"{counts}.{c}") for c in COUNTS})
    return F.struct(*[F.least(F.lit(BINS), F.floor(F.coalesce(rule(struct), F.lit(0.0)) * BINS))
                      .cast("int").alias(name) for name, rule in RULES.items()])


def binomial_tail(rejected: int, total: int, share: float) -> float:
    """Probability of at most ``rejected`` of ``total`` draws when each has chance ``share``."""
    k = np.arange(rejected + 1)
    steps = np.log(np.maximum(total - k[:-1], 1)) - np.log(k[:-1] + 1) + math.log(share) - math.log1p(-share)
    logs = total * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs).sum()))


def fit_cutoffs(counted: DataFrame, counts: str, labels: DataFrame, key: str = "doc_id",
                stratum: str = "lang", false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum: ``stratum``, ``cutoffs`` (map from rule to its cutoff bin).

    ``labels`` has ``key`` and ``quality`` (1: good). With probability ``1 - error``, every
    stratum loses at most the share ``false_rejection`` of its good documents to all rules
    together."""
    binned = counted.select(F.col(key).alias("k"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                            _bins(counts).alias("bins"))
    known = labels.where("quality in (0, 1)").select(F.col(key).alias("k"), "quality")
    labelled = materialise(binned.join(known, "k").withColumn("sets", (F.col("quality") == 1) & (F.pmod(F.xxhash64("k"), F.lit(4)) == 0)), "labelled")
    strata = labelled.select("stratum").distinct().count()

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        good = np.bincount(rows["bin"], rows["n"], minlength=BINS + 1)
        above = good.sum() - np.cumsum(good)  # a cutoff rejects the bins above it
        tightest = [int(np.flatnonzero(above <= share * good.sum())[0]) for share in SHARES]
        cutoffs = [min(tightest[0] + m, BINS) for m in MARGINS] + tightest
        return pd.DataFrame({"stratum": rows["stratum"].iat[0], "rule": rows["rule"].iat[0], "step": range(len(cutoffs)), "cutoff": cutoffs})

    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"bins.{r}").alias("bin")) for r in RULES]))
    sequence = materialise(
        labelled.where("sets").select("stratum", rules.alias("r")).groupBy("stratum", "r.rule", "r.bin").agg(F.count("*").alias("n"))
        .groupBy("stratum", "rule").applyInPandas(steps, "stratum string, rule string, step int, cutoff int")
        .groupBy("stratum", "step").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoff-steps")
    all_steps = sequence.groupBy("stratum").agg(F.collect_list("cutoffs").alias("steps"))
    passed = F.filter("steps", lambda c: reduce(and_, [F.col(f"bins.{r}") <= c[r] for r in RULES]))
    # Steps only get tighter, so their number says which ones a document passes.
    tested = (labelled.where("not sets").join(all_steps, "stratum").groupBy("stratum", F.size(passed).alias("passed"))
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        n = len(MARGINS) + len(SHARES)
        good, bad = (np.cumsum(np.bincount(rows["passed"], rows[c], minlength=n + 1)).astype(np.int64) for c in ("good", "bad"))
        best, found = 0, []
        for step in range(n):
            if binomial_tail(int(good[step]), int(good[-1]), false_rejection) > error / strata:
                break
            if bad[step] - good[step] > best:
                best, found = bad[step] - good[step], [(rows["stratum"].iat[0], step)]
        return pd.DataFrame(found, columns=["stratum", "step"])

    chosen = tested.groupBy("stratum").applyInPandas(choose, "stratum string, step int")
    return materialise(sequence.join(chosen, ["stratum", "step"]).select("stratum", "cutoffs"), "quality-cutoffs")


def apply_cutoffs(counted: DataFrame, counts: str, cutoffs: DataFrame, stratum: str = "lang",
                  kept: str = "kept") -> DataFrame:
    """``counted`` with a boolean column ``kept``: no measure lies above its stratum's cutoff."""
    key, limits = free_name(counted, "cutoff_stratum"), free_name(counted, "cutoff_limits")
    limit_rows = cutoffs.select(F.col("stratum").alias(key), F.col("cutoffs").alias(limits))
    joined = (counted.withColumn(key, F.coalesce(F.col(stratum).cast("string"), F.lit("")))
              .join(limit_rows, key, "left"))
    bins = _bins(counts)
    over = [F.coalesce(bins[r] > F.col(limits)[r], F.lit(False)) for r in RULES]
    verdict = ~over[0]
    for o in over[1:]:
        verdict = verdict & ~o
    return joined.withColumn(kept, verdict).drop(key, limits)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document, to decide which texts are worth training on.

    ``base_failed`` marks texts under 50 words or with more than half their words in repeated
    three-word windows; the labelled cutoffs decide on the rest."""
    counted, counts = with_counts(read(spark, base_dir, "documents").select("doc_id", "lang", "text"))
    counted = materialise(counted.drop("text"), "quality-counts")
    cutoffs = fit_cutoffs(counted, counts, read(spark, base_dir, "labels"))
    c = lambda name: F.col(f"{counts}.{name}")
    failed = (c("n_words") < 50) | (100 * c("n_repeat_words") > 50 * c("n_words"))
    return (apply_cutoffs(counted, counts, cutoffs)
            .select("doc_id", *[c(n).alias(n) for n in COUNTS if n != "n_lines"],
                    failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the cutoffs fitted on ``labels``, with the same columns."""
    counted, counts = with_counts(docs.select("doc_id", "lang", "text"))
    cutoffs = fit_cutoffs(counted, counts, labels)
    again, counts = with_counts(docs)
    kept = free_name(again, "kept")
    return apply_cutoffs(again, counts, cutoffs, kept=kept).where(kept).select(*docs.columns)
