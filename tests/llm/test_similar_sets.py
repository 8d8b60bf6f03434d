"""Both joins of similar texts against a comparison of all pairs."""

import re

import numpy as np
import pytest

from fareflow.llm.near_duplicates import near_duplicates
from fareflow.llm.set_join import largest_difference, segment_keys, similar_documents, size_bands

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(docs, percent, width):
    sets = []
    for _, text in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, len(s), lowest[g]) for (d, _), s, g in zip(docs, sets, group)), key=str)


@pytest.fixture(scope="module")
def docs():
    """Groups of copies with more and more changed words, short texts, and odd rows, all made up for the test."""
    draw = np.random.default_rng(7)
    rows = []
    for length in (1, 3, 4, 6, 9, 11, 15, 40, 200, 700):
        start = draw.integers(0, 500, length)
        for changes in range(12):
            words = start.copy()
            words[draw.integers(0, length, changes // 2 * max(1, length // 100))] = draw.integers(0, 500)
            rows.append(" ".join(f"W{w}" for w in words[:length - changes % 3 if length > 3 else length]))
    common = " ".join(f"licence{i}" for i in range(60))
    rows += [common + " " + " ".join(f"x{w}" for w in draw.integers(0, 9999, 80)) for _ in range(40)]
    ids = draw.permutation(len(rows)).tolist()
    out = [(i, t) for i, t in zip(ids, rows)]
    return out + [(1000, None), (1001, ""), (1002, " \n"), (None, rows[85]), (None, rows[85] + " more"), (5, rows[90]), (5, rows[90])]


@pytest.mark.parametrize("join,percent,width", [(similar_documents, 85, 4), (similar_documents, 80, 5), (near_duplicates, 85, 5)])
def test_components_equal_all_pairs(spark, docs, join, percent, width):
    rows = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, node string")
    found = join(rows, percent, width) if join is similar_documents else join(rows, percent)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()]
    assert sorted(got, key=str) == plain_components(docs, percent, width)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_key(percent):
    draw = np.random.default_rng(2)
    edges = size_bands(percent)
    for _ in range(1500):
        n = int(draw.integers(2, 400))
        a = draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)
        lost = int(draw.integers(0, n))
        b = np.concatenate([a[lost:], draw.integers(0, 1 << 63, int(draw.integers(0, 1 + n // 5)), np.uint64)])
        a, b = np.unique(a), np.unique(b)
        common = len(np.intersect1d(a, b))
        if 100 * common < percent * (len(a) + len(b) - common) or common == max(len(a), len(b)):
            continue
        keys = []
        for s in (a, b):
            band = int(np.searchsorted(edges, len(s), "right")) - 1
            keys.append(np.concatenate([segment_keys(s, k, int(edges[k + 2]) - 1, percent) for k in (band - 1, band) if k >= 0]))
        assert len(np.intersect1d(*keys))
    assert largest_difference(6, 85) == 0 and largest_difference(7, 85) == 1
