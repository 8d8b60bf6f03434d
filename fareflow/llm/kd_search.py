"""Exact search for the largest inner products with KD-trees over shards of the vectors.

Each tree splits its rows at medians and keeps the tight bounding box of every
node. A search opens nodes by the best score their box allows and stops when no
box can beat the k-th score so far. Every query is first searched in one shard;
the k-th score found there is the bar in all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.storage import stored
from fareflow.llm.vectors import best, block, finite_vectors, packed, ranked
from fareflow.sources.tables import read_table

LEAF_ROWS = 128
SHARD_ROWS = 4096
QUERY_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """A KD-tree over the rows of an integer-valued matrix."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, int, int]] = []
        boxes = []
        waiting = [(0, len(points), -1)]
        while waiting:
            low, high, parent = waiting.pop()
            if parent >= 0:
                self.nodes[parent][2].append(len(self.nodes))
            own = points[self.order[low:high]]
            floor, ceiling = own.min(0), own.max(0)
            boxes.append((floor, ceiling))
            self.nodes.append((low, high, []))
            widest = int(np.argmax(ceiling - floor))
            if high - low > LEAF_ROWS and ceiling[widest] > floor[widest]:
                middle = (high - low) // 2
                self.order[low:high] = self.order[low:high][np.argpartition(own[:, widest], middle)]
                here = len(self.nodes) - 1
                waiting += [(low, low + middle, here), (low + middle, high, here)]
        self.floor, self.ceiling = (np.array(side) for side in zip(*boxes))
        self.points = points[self.order]

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows besides ``own`` that score at least ``bar``."""
        bounds = self.ceiling @ np.maximum(query, 0) + self.floor @ np.minimum(query, 0)
        heap = [(-bounds[0], 0)]
        found_ids, found = np.zeros(0, np.int64), np.zeros(0)
        while heap and -heap[0][0] >= bar:
            _, node = heapq.heappop(heap)
            low, high, below = self.nodes[node]
            for child in below:
                heapq.heappush(heap, (-bounds[child], child))
            if below:
                continue
            scores, near = self.points[low:high] @ query, ids[self.order[low:high]]
            good = (scores >= bar) & (near != own)
            found, found_ids = np.concatenate([found, scores[good]]), np.concatenate([found_ids, near[good]])
            top = best(found, found_ids, k)
            found, found_ids = found[top], found_ids[top]
            if len(found) == k:
                bar = max(bar, found[-1])
        return found_ids, found


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                ids, points = block(batch, "base", row)
                key = ids.tobytes()
                if key != last:
                    last, tree = key, KDTree(points)
                query_ids, queries = block(batch, "query", row)
                bars = queries[:, -1]
                out = [tree.search(q, ids, own, k, bar) for q, own, bar in zip(queries[:, :-1], query_ids, bars)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(i) for i, _ in out])),
                     pa.array(np.concatenate([i for i, _ in out])),
                     pa.array(np.concatenate([s for _, s in out]).astype(np.int64))], ["query_id", "vec_id", "score"])

    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k rows with the largest inner product for every query row, itself excepted.

    Args:
        vectors: vec_id (unique), embedding (whole-valued doubles) and length.
        is_query: Marks the rows that are also queries.

    Returns:
        query_id, rank from 1, vec_id, score; ties go to smaller ids. Only vectors
        of the query's length are compared. With fewer than k others, all are
        returned. Exact while products stay below 2**53.
    """
    shards = stored(packed(vectors, ["length"], "base", SHARD_ROWS)
                    .withColumn("shard", F.xxhash64("base_ids")), "vector-shards")
    queries = vectors.where(is_query)
    home = shards.groupBy("length").agg(F.min("shard").alias("shard"))

    def search(asked: DataFrame, where: DataFrame) -> DataFrame:
        blocks = packed(asked.withColumn("embedding", F.concat("embedding", F.array("bar"))), ["length"], "query", QUERY_ROWS)
        pairs = where.join(blocks, "length").select("base_ids", "base_values", "query_ids", "query_values")
        return stored(pairs.mapInArrow(_search(k), FOUND), "found")

    first = search(queries.withColumn("bar", F.lit(float("-inf"))), shards.join(home, ["length", "shard"], "left_semi"))
    bars = first.groupBy("query_id").agg(F.min("score").cast("double").alias("bar"), F.count("*").alias("n")).where(f"n = {k}")
    told = queries.join(bars.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn(
        "bar", F.coalesce("bar", F.lit(float("-inf")))).select("vec_id", "embedding", "length", "bar")
    rest = search(told, shards.join(home, ["length", "shard"], "left_anti"))
    return ranked(first.union(rest), k)


def embedding_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Search all embeddings, in steps of 1/1024, for the best partners of every hundredth row."""
    vectors = finite_vectors(read_table(spark, folder, "embeddings")).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * 1024).cast("double")))
    return largest_products(vectors, F.col("vec_id") % 100 == 0, k)
