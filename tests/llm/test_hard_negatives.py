"""Hard negatives against a full sort of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import hard_negatives as hn

ROWS = "vec_id long, label long, point array<long>, length int"


def plain_search(ids, labels, points, anchors):
    out = set()
    for a in anchors:
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in positives:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out |= {(ids[a], ids[p], r + 1, ids[i], scores[p], scores[i]) for r, i in enumerate(near)}
    return out


@pytest.mark.parametrize("shard_rows", [16, 8192])
def test_equals_full_sort(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hn, "FIRST_DEPTH", 2)
    draw = np.random.default_rng(5)
    points = draw.integers(-4, 5, (700, 6))
    points[100:140] = points[100]  # Many equal rows, so many ties.
    points[300] = 0
    ids, labels = draw.permutation(700) - 50, draw.integers(0, 3, 700)
    rows = spark.createDataFrame([(int(i), int(l), p.tolist(), 6) for i, l, p in zip(ids, labels, points)]
                                 + [(9999, 1, [1, 2], 2), (10000, 2, [1, 2], 2)], ROWS)
    found = hn.hard_negatives(rows, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(ids, labels, points, np.flatnonzero(ids % 10 == 0))


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(0, 1, [2, 1], 2), (1, 1, [3, 0], 2), (2, 5, [2, 1], 2)], ROWS)
    assert [tuple(r) for r in hn.hard_negatives(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 6, 5)]
    assert hn.hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_search_stops_early():
    points = np.arange(100_000).reshape(-1, 1) % 5000
    shard = hn.Shard(np.arange(100_000), np.zeros(100_000), points)
    met = []
    window = hn.Best(hn.LOWEST, hn.HIGHEST, 3)
    offer = window.offer
    window.offer = lambda scores, ids: (met.append(len(ids)), offer(scores, ids))
    shard.search(np.array([2]), np.ones(100_000, bool), [window])
    assert sum(met) < 1000 and window.ids.tolist() == [4999, 9999, 14999]
