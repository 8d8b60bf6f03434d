"""SuperMinHash signatures of word-shingle sets, in NumPy.

Each shingle deals its ranks 0, 1, 2, ... to the places of the signature in an
order of its own, and a place keeps the smallest rank (plus a random fraction)
that it is dealt. Because one shingle never deals two places the same rank, the
share of equal places varies less than with independent hashes. A text stops
dealing once no place can improve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fareflow.llm.words import BASE, hash_words, mix, split_words

SHINGLE = 5
PLACES = 256
# Largest chance that two texts just similar enough share no band.
MISS = 5e-6
SLICE = 16_384
UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and the n + 1 bounds of the texts.

    A shingle is ``width`` words. A text with fewer words has one shingle, all its words; a text without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words)
    parts, sizes = [], np.zeros(len(texts) + 1, np.int64)
    for i in range(len(texts)):
        own = hashes[words.first[i]:words.first[i + 1]]
        size = min(width, len(own))
        if size:
            sums = np.full(len(own) - size + 1, size, np.uint64)
            for k in range(size):
                sums = sums * np.uint64(BASE) + own[k:len(own) - size + 1 + k]
            parts.append(np.unique(mix(sums)))
            sizes[i + 1] = len(parts[-1])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.cumsum(sizes)


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(BASE)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The signature of each set, PLACES values a row."""
    out = np.full((len(bounds) - 1, PLACES), UNSET)
    flat = out.reshape(-1)
    owners = np.repeat(np.arange(len(out)), np.diff(bounds))
    for low in range(0, len(shingles), SLICE):
        items, owner = shingles[low:low + SLICE], owners[low:low + SLICE]
        order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(items), 1))
        left = np.arange(len(items))
        first, last = owner[0], owner[-1] + 1
        for rank in range(PLACES):
            draw = mix(items[left] + np.uint64((rank + 1) * BASE & 0xFFFFFFFFFFFFFFFF))
            pick = rank + ((draw >> np.uint64(32)) * np.uint64(PLACES - rank) >> np.uint64(32)).astype(np.int64)
            place = order[left, pick]
            order[left, pick] = order[left, rank]
            value = np.uint64(rank << 32) | (draw & np.uint64(0xFFFFFFFF))
            np.minimum.at(flat, owner[left] * PLACES + place, value)
            worst = out[first:last].max(1) >> np.uint64(32)
            left = left[worst[owner[left] - first] > rank]
            if not len(left):
                break
    return out


def band_places(min_percent: int) -> int:
    """Places per band: as many as still let texts with this similarity meet in some band.

    Two texts with similarity s share a band of n places with probability s**n.
    """
    return max([n for n in range(1, PLACES + 1) if (1 - (min_percent / 100) ** n) ** (PLACES // n) <= MISS], default=1)


def band_keys(signature: np.ndarray, places: int) -> np.ndarray:
    """A key for every run of ``places`` values of each signature. Keys of different bands do not meet."""
    n_bands = PLACES // places
    bands = signature[:, :n_bands * places].reshape(-1, n_bands, places)
    keys = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(places):
        keys = mix(keys * np.uint64(BASE) + bands[:, :, k])
    return keys
