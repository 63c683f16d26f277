"""Words and their hashes for whole Arrow batches of text, computed with array operations.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Its hash is a polynomial over random 64-bit byte codes, taken from one running
sum over the batch, so the cost per character is a few array operations and no Python loop runs
over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: ``bounds[i]:bounds[i+1]`` are those of text i."""

    data: np.ndarray        # the texts' UTF-8 bytes, one after another
    offsets: np.ndarray     # where each text starts in data, and the end
    start: np.ndarray       # byte range of each word
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into row ranges of about ``chunk_bytes`` of text (one row at least), with
    the text column as large strings; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        texts = texts.fill_null("")
        sizes = np.diff(_offsets(texts))
        part = np.cumsum(sizes) // chunk_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a), texts.slice(a, b - a)


def _offsets(texts: pa.Array) -> np.ndarray:
    raw = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    return raw[texts.offset:texts.offset + len(texts) + 1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """Hashes of the byte ranges ``start:end`` of ``data``; an empty range hashes to a constant."""
    codes = _CODES[_LOWER] if lower else _CODES
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power_table(_INVERSE, len(data) + 1)[start])


def split_words(texts: pa.Array, lower: bool = True, in_word: np.ndarray = _IN_WORD) -> Words:
    """The words of a large-string array without nulls; ``lower`` folds A-Z before hashing and
    ``in_word`` says for each byte value whether it can be part of a word."""
    raw = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[raw[0]:raw[-1]]
    offsets = raw - raw[0]
    inside = in_word[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets),
                 span_hashes(data, start, end, lower))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether all lie in that word's text."""
    h, n = words.hash, len(words.hash)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out[:max(n - k, 0)] += mix(h[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 1)
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return mix(out), np.arange(n) + size <= last


def rolling_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, at a cost that doesn't depend on ``size``."""
    n = len(words.hash)
    total = np.zeros(n + size, dtype=np.uint64)
    np.cumsum(words.hash * _power_table(_BASE, n), out=total[1:n + 1])
    total[n + 1:] = total[n]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return mix((total[size:] - total[:n]) * _power_table(_INVERSE, n)), np.arange(n) + size <= last


def per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """Sum of per-byte ``flags`` for each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[words.offsets[1:]] - total[words.offsets[:-1]]
