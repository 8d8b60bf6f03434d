"""Approximate nearest neighbours with partitions learned from a neighbour graph.

A sample's neighbour graph is cut into parts of equal size with few edges
between them. A small classifier learns the part from the vector. It places
every row in its likeliest part and sends each query to several likely parts,
where all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.storage import stored
from fareflow.llm.vectors import best, block, finite_vectors, packed, ranked
from fareflow.sources.tables import read_table

# The index is fitted on about this many rows, chosen by a hash of vec_id; it then holds every row.
SAMPLE_ROWS = 6_000
# Parts grow in number with the sample: at least PART_ROWS sampled rows each, at most PARTS of them.
PARTS, PART_ROWS = 64, 64
NEIGHBOURS = 10
# A query visits as many parts as held-out sample rows need to meet this share of their true neighbours.
RECALL = 0.94
FOUND = ["query_id", "vec_id", "score"]
# Results a task gathers before it hands them on.
HELD_ROWS = 1_000_000


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """The nearest other rows of each row by inner product."""
    k = min(NEIGHBOURS, len(points) - 1)
    out = np.empty((len(points), k), np.int64)
    for low in range(0, len(points), 1024):
        scores = points[low:low + 1024] @ points.T
        scores[np.arange(len(scores)), low + np.arange(len(scores))] = -np.inf
        out[low:low + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else out[low:low + 1024]
    return out


def balanced_parts(graph: np.ndarray, points: np.ndarray, n_parts: int = PARTS, rounds: int = 15) -> np.ndarray:
    """Give each node a part: halves along the main direction, then moves to where most neighbours are, within 10% of equal size."""
    part = np.zeros(len(points), np.int64)
    for _ in range(int(np.log2(n_parts))):
        halves = np.zeros(len(points), np.int64)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = points[own] - points[own].mean(0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(centred @ main, kind="stable")[len(own) // 2:]]] = 1
        part = 2 * part + halves
    room = int(np.ceil(1.1 * len(points) / n_parts))
    sizes = np.bincount(part, minlength=n_parts)
    edges = [[] for _ in points]
    for a, row in enumerate(graph):
        for b in row:
            edges[a].append(b)
            edges[b].append(a)
    for _ in range(rounds):
        moved = 0
        for node in range(len(points)):
            votes = np.bincount(part[edges[node]], minlength=n_parts)
            votes[(sizes >= room) & (np.arange(n_parts) != part[node])] = -1
            to = int(votes.argmax())
            if votes[to] > votes[part[node]]:
                sizes[part[node]] -= 1
                sizes[to] += 1
                part[node] = to
                moved += 1
        if not moved:
            break
    return part


def fit_router(points: np.ndarray, part: np.ndarray, n_parts: int = PARTS, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier from vectors to parts, with a bias in the last row."""
    inputs = np.hstack([points, np.ones((len(points), 1))])
    weights, speed, scale = (np.zeros((inputs.shape[1], n_parts)) for _ in range(3))
    truth = np.eye(n_parts)[part]
    for step in range(1, steps + 1):
        slope = inputs.T @ (probabilities(inputs @ weights) - truth) / len(points) + 1e-5 * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        weights -= 0.2 * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return weights


def probabilities(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def needed_probes(weights: np.ndarray, queries: np.ndarray, points: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many of their likeliest parts the queries must visit to meet ``recall`` of their k nearest points."""
    order = np.argsort(-(queries @ weights[:-1] + weights[-1]), axis=1, kind="stable")
    home = (points @ weights[:-1] + weights[-1]).argmax(1)
    near = np.argpartition(-(queries @ points.T), k - 1, axis=1)[:, :k]
    turn = np.argsort(order, axis=1)
    met = np.bincount(np.take_along_axis(turn, home[near], 1).ravel(), minlength=order.shape[1]).cumsum() / near.size
    return int(np.searchsorted(met, recall)) + 1


def fit_index(vectors: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS) -> dict[int, tuple[np.ndarray, float, int]]:
    """A router, input scale and number of parts to visit for each vector length, learned from a sample of ``vectors``.

    One sampled row in eight is held out of the fit, to measure how many parts k neighbours need.
    """
    total = max(1, vectors.count())
    sample = vectors.where(F.expr(f"pmod(xxhash64(vec_id), 1000000) < {1_000_000 * sample_rows / total}")).toArrow()
    lengths = sample["length"].to_numpy()
    routers = {}
    for length in np.unique(lengths):
        points = np.array(sample["embedding"].filter(pa.array(lengths == length)).to_pylist())
        scale = float(np.abs(points).max())
        points = np.unique(points / scale, axis=0)
        asked = np.random.default_rng(0).permutation(len(points)) % 8 == 0
        known = points[~asked]
        n_parts = min(PARTS, 1 << max(0, (len(known) // PART_ROWS).bit_length() - 1))
        if n_parts > 1 and len(known) > k:
            weights = fit_router(known, balanced_parts(neighbour_graph(known), known, n_parts), n_parts)
            routers[int(length)] = weights, scale, needed_probes(weights, points[asked], known, k)
    return routers


def _route(routers, probes: int | None = None):
    """List the likeliest parts of each vector, as many as its router asks for or ``probes``; lengths without a router have the one part 0."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.full(batch.num_rows, None, object)
            lengths = batch.column("length").to_numpy()
            vectors = batch.column("embedding")
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                weights, scale, needed = routers.value.get(int(length), (np.zeros((length + 1, 1)), 1.0, 1))
                points = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length) / scale
                order = np.argsort(-(points @ weights[:-1] + weights[-1]), axis=1, kind="stable")
                for row, own in zip(rows, order[:, :probes or needed]):
                    parts[row] = own.astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(parts), pa.list_(pa.int32()))],
                                             [*batch.schema.names, "parts"])

    return route


def _compare(k: int):
    """Find each query's k best rows of a part. Blocks of one part arrive in a row and share one running best."""

    def leading(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_ids, ids, scores = (np.concatenate(side) for side in zip(*found))
        order = np.lexsort((ids, -scores, query_ids))
        query_ids = query_ids[order]
        top = np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
        return query_ids[top], ids[order][top], scores[order][top]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            for row, part in enumerate(zip(batch.column("length").to_pylist(), batch.column("part").to_pylist())):
                if held and part != last:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in leading(held)], FOUND)
                    held = []
                last = part
                ids, points = block(batch, "base", row)
                query_ids, queries = block(batch, "query", row)
                scores = queries @ points.T
                scores[query_ids[:, None] == ids] = -np.inf
                top = [best(s, ids, k) for s in scores]
                found = np.repeat(query_ids, [len(t) for t in top]), ids[np.concatenate(top)], np.concatenate([s[t] for s, t in zip(scores, top)])
                held.append(tuple(x[found[2] > -np.inf] for x in found))
                if sum(len(x[0]) for x in held) > HELD_ROWS:
                    held = [leading(held)]
                    if len(held[0][0]) > HELD_ROWS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], FOUND)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in leading(held)], FOUND)

    return compare


def nearest(vectors: DataFrame, is_query: Column, k: int, probes: int | None = None) -> DataFrame:
    """About the k nearest rows by inner product for every query row, itself excepted.

    ``vectors`` has vec_id (unique), embedding and length; only vectors of equal
    length are compared. Returns query_id, rank from 1, vec_id and the exact
    score; ties go to smaller ids. A small or uniform table is one part and searched whole.
    ``probes`` sets how many parts a query visits; by default the index measures how many it needs.
    """
    routers = vectors.sparkSession.sparkContext.broadcast(fit_index(vectors, k))
    schema = "vec_id long, embedding array<double>, length int, parts array<int>"
    placed = vectors.mapInArrow(_route(routers, 1), schema).withColumn("part", F.col("parts")[0])
    asked = vectors.where(is_query).mapInArrow(_route(routers, probes), schema).withColumn("part", F.explode("parts"))
    keys = ["length", "part"]
    # Blocks of a part lie side by side, also where a large part fills several tasks.
    base = stored(packed(placed, keys, "base").repartitionByRange(*keys, F.xxhash64("base_ids")).sortWithinPartitions(*keys), "vector-parts")
    queries = stored(packed(asked, keys, "query", 256), "queries")
    found = base.join(queries, keys).select(*keys, "base_ids", "base_values", "query_ids", "query_values").mapInArrow(
        _compare(k), "query_id long, vec_id long, score double")
    return ranked(stored(found, "found"), k)


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Search all embeddings for the neighbours of every twentieth row; zero vectors take no part."""
    vectors = finite_vectors(read_table(spark, folder, "embeddings")).where(F.exists("embedding", lambda x: x != 0))
    return nearest(vectors, F.col("vec_id") % 20 == 0, k)
