"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Well-formed values are found by pattern and check. A character tagger (bidirectional LSTM with CRF
transitions), trained from such labelled spans, adds values whose form the patterns miss. It reads
overlapping windows; where windows disagree on a character, the one that sees most on both sides of it
decides for the whole text.

The tagger only reads windows with a digit or an at sign: every kind of value has one. Training
takes a bounded sample, ``TRAIN_WINDOWS`` windows from about ``TRAIN_DOCUMENTS`` documents; all texts are scanned
whole. Spans count characters, end exclusive.

Defined results: null and empty texts have no spans; a span added by the tagger never overlaps one
found by pattern; without any labelled span nothing is added."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.tables import read
from commitpulse.llm.tagger import Tagger, encode
from commitpulse.llm.words import text_chunks

KINDS = ["email", "ip", "card", "phone"]
WINDOW = 64
STRIDE = 32
TRAIN_DOCUMENTS = 20_000
TRAIN_WINDOWS = 2_000
SHORTEST_ADDED = 7       # characters
DECODE_WINDOWS = 2_048   # windows read at once
_BEFORE_AT = frozenset("".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits, and saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _BEFORE_AT:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, 0, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def well_formed_spans(text: str) -> list[Span]:
    """Values found by pattern, ordered by start and kind."""
    found = list(_emails(text))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _window_starts(text: str) -> list[int]:
    """Windows over all digits and at signs, each of which lies in two of them at least."""
    blocks = sorted({m.start() // STRIDE for m in _TRIGGER.finditer(text)})
    return sorted({b * STRIDE + shift for b in blocks for shift in (-STRIDE, -STRIDE // 2, 0)})


def _cut(text: str, start: int) -> np.ndarray:
    ahead = max(0, -start)
    return np.concatenate([np.full(ahead, 97), encode(text[max(start, 0):start + WINDOW], WINDOW - ahead)])


def _tags(spans: list[Span], start: int) -> np.ndarray:
    """0 outside; for each kind one tag for its first character and one for the rest."""
    tags = np.zeros(WINDOW, dtype=np.int64)
    for a, kind, b in spans:
        if a < start + WINDOW and b > start:
            tags[max(a - start, 0):b - start] = 2 * kind + 2
            if a >= start:
                tags[a - start] = 2 * kind + 1
    return tags


def train_tagger(docs: DataFrame) -> Tagger | None:
    """Fit the tagger on windows of a bounded sample of ``docs``, labelled by pattern."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, "text"):
            rows = []
            for text in texts.to_pylist():
                spans = well_formed_spans(text)
                rows += [(_cut(text, s).astype(np.uint8).tobytes(), _tags(spans, s).astype(np.uint8).tobytes()) for s in _window_starts(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1)], ["window", "tags"])

    every = max(1, docs.count() // TRAIN_DOCUMENTS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "text")
    rows = (sample.mapInArrow(cut, "window binary, tags binary").distinct()
            .orderBy(F.xxhash64("window"), "window").limit(TRAIN_WINDOWS).toArrow())
    texts, tags = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in ("window", "tags"))
    return Tagger(2 * len(KINDS) + 1).fit(texts, tags) if tags.any() else None


def added_spans(tagger: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Values that the tagger finds in each text beyond the ``known`` ones."""
    places = [(i, s) for i, text in enumerate(texts) for s in _window_starts(text)]
    votes: list[dict[int, tuple[int, int]]] = [{} for _ in texts]  # character: (context on its shorter side, tag)
    margin = np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW))
    for k in range(0, len(places), DECODE_WINDOWS):
        part = places[k:k + DECODE_WINDOWS]
        found = tagger.decode(np.stack([_cut(texts[i], s) for i, s in part]))
        for (i, start), tags in zip(part, found, strict=True):
            for at in range(max(0, -start), min(WINDOW, len(texts[i]) - start)):
                if votes[i].get(start + at, (-1, 0))[0] < margin[at]:
                    votes[i][start + at] = int(margin[at]), int(tags[at])
    out = []
    for text, vote, taken in zip(texts, votes, known, strict=True):
        spans: list[list[int]] = []
        for at in sorted(a for a, (_, tag) in vote.items() if tag):
            tag = vote[at][1]
            kind = (tag - 1) // 2
            if spans and tag % 2 == 0 and spans[-1][1:] == [kind, at]:
                spans[-1][2] = at + 1
            else:
                spans.append([at, kind, at + 1])
        out.append([(a, k, b) for a, k, b in spans if b - a >= SHORTEST_ADDED and _TRIGGER.search(text, a, b)
                    and not any(a < y and x < b for x, _, y in taken)])
    return out


def _label(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, the number of well-formed values of each kind, a SHA-256
    of their spans, and all spans, as kind:start:end joined by commas."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, column in text_chunks(batches, "text"):
            texts = column.to_pylist()
            base = [well_formed_spans(t) if _TRIGGER.search(t) else [] for t in texts]
            more = added_spans(tagger, texts, base) if tagger else [[] for _ in texts]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *counts, pa.array([hashlib.sha256(_label(s).encode()).hexdigest() for s in base]),
                 pa.array([_label(s + m) for s, m in zip(base, more, strict=True)])],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, to remove it before training."""
    docs = read(spark, base_dir, "documents")
    return find_personal_data(docs, train_tagger(docs))
