"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Each task holds some anchors and reads its share of the rows in shards. In a
shard every dimension has a sorted list. An anchor reads all lists from the end
that its sign prefers, scores each row it meets there, and stops once no unread
row can enter any of its score windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.storage import stored
from fareflow.llm.vectors import finite_vectors
from fareflow.sources.tables import read_table

# The rows are dealt to this many tasks for each block of anchors. The number is
# fixed, so the rows found grow with the anchors and not with anchors times rows.
LANES = 12
ANCHOR_ROWS = 2048
SHARD_ROWS = 8192
FIRST_DEPTH = 64
LOWEST, HIGHEST = -(1 << 62), 1 << 62


class Shard:
    """Rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        order = np.argsort(points, axis=0, kind="stable")
        self.sorted = np.take_along_axis(points, order, 0)
        self.place = np.empty(order.shape, np.int32)
        np.put_along_axis(self.place, order, np.arange(len(points), dtype=np.int32)[:, None], 0)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list["Best"]) -> None:
        """Offer every row to the anchor's windows until the rest cannot enter them."""
        last = len(self.points) - 1
        up, down = anchor > 0, anchor < 0
        # The depth at which sorted access first meets a row in any list.
        met = np.full(last + 1, last, np.int32)
        if up.any():
            met = np.minimum(met, last - self.place[:, up].max(1))
        if down.any():
            met = np.minimum(met, self.place[:, down].min(1))
        depth, done = FIRST_DEPTH, 0
        while done <= last:
            fresh = np.flatnonzero((met >= done) & (met < depth) & allowed)
            scores = self.points[fresh] @ anchor
            for window in windows:
                window.offer(scores, self.ids[fresh])
            done = min(depth, last + 1)
            if done <= last:
                bound = anchor[up] @ self.sorted[last - done, up] + anchor[down] @ self.sorted[done, down]
                if all(bound < window.bar() for window in windows):
                    break
            depth *= 2


class Best:
    """The k highest scores from ``low`` to ``high`` so far, ties to smaller ids."""

    def __init__(self, low: int, high: int, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def bar(self) -> int:
        """Rows below this score cannot enter."""
        return max(self.low, int(self.scores[-1])) if len(self.scores) == self.k else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = np.flatnonzero((scores >= self.bar()) & (scores <= self.high))
        if len(good):
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            top = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[top], ids[top]


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("point").flatten().to_numpy().reshape(rows.num_rows, -1)


def _search(k: int, same_label: bool):
    """Search sorted rows: for each task key the anchors come first, then the rows to search."""

    def finish(anchors: list[tuple]) -> pa.RecordBatch:
        found = [(own, place, window) for own, _, _, windows in anchors for place, window in enumerate(windows)]
        sizes = [len(w.ids) for _, _, w in found]
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([f[i] for f in found], t), sizes)) for i, t in ((0, np.int64), (1, np.int32))]
            + [pa.array(joined([getattr(w, c) for _, _, w in found])) for c in ("ids", "scores")],
            ["anchor_id", "place", "vec_id", "score"])

    def scan(waiting: list[pa.RecordBatch], anchors: list[tuple]) -> None:
        ids, labels = (np.concatenate([b.column(c).to_numpy() for b in waiting]) for c in ("vec_id", "label"))
        shard = Shard(ids, labels, np.concatenate([_matrix(b) for b in waiting]))
        for own, label, point, windows in anchors:
            allowed = (labels == label) & (ids != own) if same_label else labels != label
            shard.search(point, allowed, windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, anchors, waiting = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("length", "anchor_block", "lane", "is_row")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(low, high - low)
                if key != tuple(keys[:3, low]):
                    if waiting:
                        scan(waiting, anchors)
                    if anchors:
                        yield finish(anchors)
                    key, anchors, waiting = tuple(keys[:3, low]), [], []
                if not keys[3, low]:
                    anchors += [(own, label, point, [Best(*w, k) for w in zip(*bounds)]) for own, label, point, *bounds in zip(
                        part.column("vec_id").to_pylist(), part.column("label").to_pylist(), _matrix(part),
                        part.column("lows").to_pylist(), part.column("highs").to_pylist())]
                    continue
                for start in range(0, part.num_rows, SHARD_ROWS):
                    waiting.append(part.slice(start, SHARD_ROWS))
                    if sum(b.num_rows for b in waiting) >= SHARD_ROWS:
                        scan(waiting, anchors)
                        waiting = []
        if waiting:
            scan(waiting, anchors)
        if anchors:
            yield finish(anchors)

    return search


def best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows in each score window of each anchor.

    Args:
        rows: vec_id, label, point (array of longs), length.
        anchors: The same columns, then lows and highs, the inclusive bounds of each window.
        same_label: Search the rows of the anchor's own label, itself excepted, or those of all other labels.

    Returns:
        anchor_id, place (of the window, from 0), rank from 1, vec_id and score.
    """
    counted = anchors.groupBy("length").agg(F.ceil(F.count("*") / ANCHOR_ROWS).alias("blocks"))
    nothing = F.lit(None).cast("array<long>")
    asked = anchors.join(counted, "length").select(
        "length", F.expr("pmod(xxhash64(vec_id), blocks)").alias("anchor_block"),
        F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"), F.lit(0).alias("is_row"),
        "vec_id", "label", "point", "lows", "highs")
    given = rows.join(counted, "length").select(
        "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("anchor_block"),
        F.expr(f"CAST(pmod(xxhash64(vec_id, 1), {LANES}) AS INT)").alias("lane"), F.lit(1).alias("is_row"),
        "vec_id", "label", "point", nothing.alias("lows"), nothing.alias("highs"))
    keys = ["length", "anchor_block", "lane"]
    found = (asked.union(given).repartition(*keys).sortWithinPartitions(*keys, "is_row")
             .mapInArrow(_search(k, same_label), "anchor_id long, place int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """Negatives that score from ``low_percent`` to 100% of each of an anchor's best positives.

    Args:
        rows: vec_id (unique), label, point (array of longs) and length, none null. Only points of
            equal length are compared. Inner products must fit a long.
        is_anchor: Marks the rows that are also anchors.

    Returns:
        anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score. The
        positives are the anchor's ``n_positives`` best other rows of its label, ties to smaller
        ids. A positive without a negative in its window, or with a score below 0, has no rows.
    """
    anchors = rows.where(is_anchor)
    whole = lambda bound: F.array(F.lit(bound).cast("long"))
    positives = stored(best_in_windows(
        rows, anchors.withColumns({"lows": whole(LOWEST), "highs": whole(HIGHEST)}), n_positives, True)
        .select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score")), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))).positive_score.alias("highs"))
    # The least whole score that is at least the given share of the positive's.
    told = anchors.join(windows, "vec_id").withColumn(
        "lows", F.expr(f"transform(highs, s -> -((-{low_percent} * s - pmod(-{low_percent} * s, 100L)) div 100))"))
    found = best_in_windows(rows, told, n_negatives, False)
    return found.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine all embeddings, in steps of 1/256, for every hundredth row. Every seventh row takes the next label first."""
    table = read_table(spark, folder, "embeddings").where("label IS NOT NULL")
    rows = finite_vectors(table, "label").select(
        "vec_id", F.expr("CAST(IF(vec_id % 7 = 0, (label + 1) % 10, label) AS LONG)").alias("label"),
        F.transform("embedding", lambda x: F.floor(x * 256)).alias("point"), "length")
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
