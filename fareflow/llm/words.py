"""Words of whole Arrow text columns as NumPy arrays: positions, hashes and shingles.

A word is a run of bytes other than the space and 0x09-0x0D; A-Z count as
a-z. All functions work on every byte of every text, in windows, so memory
follows one batch of rows and not the length of the longest text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20
# An odd base is invertible modulo 2**64, so a word's hash can be cut out of running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


@dataclass
class Words:
    """Words of one batch of texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept and grown as needed."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, WINDOW_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not data or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Find the lower-cased words of every text."""
    raw, bounds = text_bytes(texts)
    data = LOWER[raw]
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = solid[edges + 1]
    ends[edges - 1] = solid[edges]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal wherever the word stands."""
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        low = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, low + WINDOW_BYTES, "right")))
        piece = words.data[low:words.end[to - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(piece)), out=sums[1:])
        start, end = words.start[at:to] - low, words.end[at:to] - low
        out[at:to] = mix((sums[end] - sums[start]) * powers(INVERSE, len(piece))[start])
        at = to
    return out


def text_chunks(texts: pa.Array, limit: int = 2 << 20):
    """Cut a text column into runs of rows of about ``limit`` bytes, one row at least, as (first row, texts)."""
    _, bounds = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        yield low, texts.slice(low, high - low)
        low = high
