"""Recall and result size of the learned-partition search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import learned_partitions
from fareflow.llm.learned_partitions import fit_index, nearest
from fareflow.llm.vectors import finite_vectors


def clustered(spark, n, spread):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, n)] + spread * rng.normal(size=(n, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points, finite_vectors(spark.createDataFrame(
        [(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"))


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_recall_with_measured_probes(spark, spread):
    points, vectors = clustered(spark, 3000, spread)
    out = nearest(vectors, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert (out.groupby("query_id").size() == 10).all()
    hits = 0
    for query, found in out.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(found.vec_id) & set(np.argsort(-scores)[:10]))
    assert hits >= 0.9 * len(out)


def test_clustered_vectors_visit_fewer_parts(spark):
    tight, loose = (fit_index(clustered(spark, 3000, spread)[1], 10)[16][2] for spread in (0.2, 3.0))
    assert tight < loose


def test_blocks_of_a_part_share_one_running_best(spark, monkeypatch):
    # All vectors are equal, so they form one part of several blocks.
    rows = spark.range(5000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    monkeypatch.setattr(learned_partitions, "ranked", lambda found, k: found)
    found = nearest(finite_vectors(rows), F.col("vec_id") < 3, 4)
    assert sorted((r.query_id, r.vec_id) for r in found.collect() if r.vec_id < 5)[:4] == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert found.count() <= 3 * 4 * 2
