"""Prediction by partial matching over bytes: a trie of contexts with escapes and symbol exclusion.

A text is read as its lower-cased words, each followed by a space, the last by
a line feed that ends the text. The model gives each byte a probability from
the longest context it knows. A byte not seen there costs an escape to the
next shorter context, in which the bytes already ruled out are excluded, and
at last to a uniform choice. Probabilities of all texts sum to at most one.
"""

from __future__ import annotations

import numpy as np

from fareflow.llm.words import Words

ORDER = 5
END = 0x0A
GAP = 0x20
# What a seen symbol's count gives up to symbols not seen in its context.
DISCOUNT = 0.5
TINY = 1e-9
UNUSED = np.uint64(0xFFFFFFFFFFFFFFFF)


def tail(grams: np.ndarray, n: int) -> np.ndarray:
    """The last n bytes of each gram."""
    return grams & np.uint64((1 << 8 * n) - 1)


def text_grams(words: Words, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams of texts low to high - 1 in order, and the number of grams of each text.

    A gram is a symbol (low byte) with the ORDER bytes before it. What precedes
    a text's first word is all END.
    """
    a, b = words.first[low], words.first[high]
    start, length = words.start[a:b], words.end[a:b] - words.start[a:b]
    n_words = np.diff(words.first[low:high + 1])
    owner = np.repeat(np.arange(high - low), n_words)
    symbols = np.bincount(owner, length + 1, high - low).astype(np.int64) + (n_words == 0)
    begin = np.cumsum(symbols + ORDER) - symbols
    before = np.cumsum(length + 1) - length - 1
    place = begin[owner] + before - np.repeat(before[np.minimum(words.first[low:high] - a, len(before) - 1)], n_words) if b > a else start
    stream = np.full(int((symbols + ORDER).sum()), END, np.uint8)
    source = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
    stream[source + np.repeat(place - start, length)] = words.data[source]
    stream[place + length] = GAP
    stream[begin + symbols - 1] = END
    grams = np.zeros(len(stream) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        grams |= stream[ORDER - back:len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    scored = np.ones(len(stream), bool)
    scored[(begin[:, None] - ORDER + np.arange(ORDER)).ravel()] = False
    return grams[scored[ORDER:]], symbols


class Trie:
    """Context counts by order, ready to score grams. Built from (gram, count) arrays per order.

    ``counts[k]`` holds sorted grams of k context bytes and a symbol. If it has
    one gram of a context, it must have all of them, and so must the shorter contexts.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.counts = counts
        self.contexts = []
        for k, (grams, n) in enumerate(counts):
            context, at = np.unique(grams >> np.uint64(8), return_index=True)
            seen = np.add.reduceat(n, at) if len(n) else n
            kinds = np.diff(np.append(at, len(grams)))
            escape = DISCOUNT * kinds
            entry = [context, np.log10(seen), np.log10(escape / seen)]
            if k:
                shorter = np.add.reduceat(self.find(k - 1, tail(grams, k), n), at) if len(n) else n
                shorter_contexts, total, spare = totals
                where = np.searchsorted(shorter_contexts, tail(context, k - 1))
                room = np.maximum(total[where] - shorter, TINY)
                rest = np.maximum(spare[where] - DISCOUNT * kinds, TINY)
                entry += [np.log10(room), np.log10(np.minimum(rest / room, 1))]
            self.contexts.append(entry)
            totals = context, seen, escape
        self.uniform = -np.log10(max(1, 256 - len(counts[0][0])))

    def find(self, order: int, grams: np.ndarray, missing) -> np.ndarray:
        """Counts of grams of one order, or ``missing``."""
        keys, n = self.counts[order]
        if not len(keys):
            return np.broadcast_to(missing, grams.shape)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return np.where(keys[at] == grams, n[at], missing)

    def walk(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probabilities by descending from the longest known context of each gram."""
        out = np.full(len(grams), np.nan)
        spent = np.zeros(len(grams))
        room, escape = np.zeros(len(grams)), np.zeros(len(grams))
        started = np.zeros(len(grams), bool)
        for order in range(ORDER, -1, -1):
            entry = self.contexts[order]
            if not len(entry[0]):
                continue
            context = tail(grams, order + 1) >> np.uint64(8)
            at = np.minimum(np.searchsorted(entry[0], context), len(entry[0]) - 1)
            known = entry[0][at] == context
            fresh = known & ~started
            room[fresh], escape[fresh] = entry[1][at[fresh]], entry[2][at[fresh]]
            started |= known
            count = self.find(order, tail(grams, order + 1), 0)
            hit = np.isnan(out) & started & (count > 0)
            out[hit] = spent[hit] + np.log10(count[hit] - DISCOUNT) - room[hit]
            spent[started] += escape[started]
            if order:
                room[known], escape[known] = entry[3][at[known]], entry[4][at[known]]
        missed = np.isnan(out)
        out[missed] = spent[missed] + self.uniform
        return out


class ScoreTable:
    """Scores of distinct grams in a hash table."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        bits = max(4, int(2 * len(grams)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, UNUSED), np.full(1 << bits, np.nan, np.float32)
        slot, left = self.slot(grams), np.arange(len(grams))
        while len(left):
            free = left[self.keys[slot[left]] == UNUSED]
            self.keys[slot[free]] = grams[free]
            done = self.keys[slot[left]] == grams[left]
            self.values[slot[left[done]]] = scores[left[done]]
            left = left[~done]
            slot[left] = (slot[left] + 1) & self.last

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The score of each gram, NaN where the table has none."""
        slot = self.slot(grams)
        found = self.keys[slot]
        out = self.values[slot]
        left = np.flatnonzero((found != grams) & (found != UNUSED))
        while len(left):
            slot[left] = (slot[left] + 1) & self.last
            found = self.keys[slot[left]]
            out[left] = self.values[slot[left]]
            left = left[(found != grams[left]) & (found != UNUSED)]
        return out
