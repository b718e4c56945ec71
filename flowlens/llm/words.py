"""Word and shingle hashes of many texts at once, computed on their UTF-8 bytes.

A word is a maximal run of word bytes. Its 64-bit hash sums a random number
per byte value times a power of an odd base, so all words of a batch come from
one running sum. Texts are hashed alike in every task and every run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed in one step; bounds the memory of the running sum.
_STEP = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, word_bytes: np.ndarray, lower: bool) -> None:
        self.is_word = word_bytes
        self.values = numbered(256)
        if lower:
            self.values[65:91] = self.values[97:123]


def _all_but(*ranges: tuple[int, int]) -> np.ndarray:
    keep = np.ones(256, bool)
    for low, high in ranges:
        keep[low:high + 1] = False
    return keep


# Words between ASCII white space, as written or in lower case.
SPACED = WordRule(_all_but((0x20, 0x20), (0x09, 0x0D)), lower=False)
SPACED_LOWER = WordRule(SPACED.is_word, lower=True)
# Words of letters, digits and all characters beyond ASCII, in lower case.
PLAIN = WordRule(_all_but((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)), lower=True)


@dataclass
class Words:
    """The words of several texts in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of texts without NULLs, and the offsets where each starts and the last ends."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.empty(0, np.uint8)
    return joined, at - at[0]


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    """Split and hash texts; byte positions count from the first byte of the first text."""
    data, offsets = text_bytes(texts)
    inside = rule.is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word ends with its text, even where the next one goes on with a word byte.
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hashed(data, starts, ends, rule.values), np.searchsorted(starts, offsets), starts, ends)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    powers = inverse = np.empty(0, np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + _STEP, side="right")))
        span = int(ends[stop - 1] - low)
        if span > len(powers):
            powers, inverse = _powers(_BASE, max(span, _STEP)), _powers(_INVERSE, max(span, _STEP))
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[data[low:low + span]] * powers[:span], out=sums[1:])
        out[at:stop] = (sums[ends[at:stop] - low] - sums[starts[at:stop] - low]) * inverse[starts[at:stop] - low]
        at = stop
    return mixed(out)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text; returns the hashes and the first word of each."""
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        sums = sums * np.uint64(_BASE) + words.hashes[k:n - size + 1 + k]
    last = np.repeat(words.first[1:], words.counts)[:n - size + 1]
    at = np.flatnonzero(np.arange(n - size + 1) + size <= last)
    return mixed(sums[at]), at
