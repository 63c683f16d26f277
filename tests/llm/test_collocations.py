"""Phrase mining against counting every phrase in plain Python. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from commitpulse.llm import collocations
from commitpulse.llm.collocations import frequent_beginnings, mine_phrases

SCHEMA = "doc_id long, text string, lang string, rank string, n string"


def phrases_by_counting(rows, least, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        fragments = {q[i:i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                     if 100 * a >= 80 * f[q[i:i + k]]}
        scored = []
        for p in frequent.keys() - fragments:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    vocabulary = ["the", "of", "old", "red", "house", "New", "York", "Émile", "naïve", "x1", "and", "stone"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = []
    for i in range(300):
        words = draw.choices(vocabulary, weights, k=draw.randint(0, 60))
        words += ["in", "NEW", "york", "city"] * draw.randint(0, 2)
        rows.append(("".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words), draw.choice(["en", "en", "de", None])))
    # One pair fills a long text, and some texts are empty, null or without a word.
    return rows + [("very often " * 6000, "en"), (None, "en"), ("", None), (" .,\n", "fr"), rows[0], rows[0]]


@pytest.mark.parametrize("range_suffixes", [collocations.RANGE_SUFFIXES, 700])
def test_phrases_equal_plain_counting(spark, texts, monkeypatch, range_suffixes):
    """With few suffixes in a range, common pairs and phrases lie across several ranges."""
    monkeypatch.setattr(collocations, "RANGE_SUFFIXES", range_suffixes)
    documents = spark.createDataFrame([(i, t, lang, "a", "b") for i, (t, lang) in enumerate(texts)], SCHEMA)
    found = mine_phrases(documents, least=12, top=40)
    assert sorted(tuple(r) for r in found.collect()) == phrases_by_counting(texts, 12, 40)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quicksort_counts_beginnings():
    rows = np.random.default_rng(1).integers(0, 5, (3000, 4)).astype(np.uint64)
    rows[:, 1:][np.cumprod(rows[:, 1:] > 0, axis=1) == 0] = 0
    rows[:, 0] += 1
    begins, counts = frequent_beginnings(rows, 20)
    expected = Counter(tuple(r[:k].tolist() + [0] * (4 - k)) for r in rows for k in (2, 3, 4) if r[k - 1])
    found = dict(zip(map(tuple, begins.tolist()), counts.tolist(), strict=True))
    assert len(found) == len(begins)
    assert found == {p: n for p, n in expected.items() if n >= 20}
