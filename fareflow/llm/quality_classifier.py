"""Text quality by a linear classifier over n-grams weighted with naive Bayes log-count ratios.

Features tell whether a byte trigram or a trigram of word shapes occurs in the
text. Each is scaled by the log ratio of its rates in good and bad texts. A
linear hinge-loss model is fitted on them by dual coordinate descent, and its
margins become probabilities through a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fareflow.llm.storage import documents
from fareflow.llm.words import hash_words, split_words, text_bytes, text_chunks
from fareflow.sources.tables import read_table

GRAM_BITS = 17
N_SHAPES = 512
N_FEATURES = (1 << GRAM_BITS) + N_SHAPES
# Labelled rows the model is fitted on, at most, chosen by a hash of doc_id. All rows are scored.
MAX_TRAINING_ROWS = 8_000
THRESHOLD = 0.3
EPOCHS = 12
WINDOW = 1 << 20


def _shapes(data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A number from 0 to 7 per word: bit 0 upper-case second letter, bit 1 odd last byte, bit 2 repeats the word before."""
    second = data[np.minimum(start + 1, end - 1)]
    last = data[end - 1]
    upper = (second >= 65) & (second <= 90) & (end - start > 1)
    odd = (last < 128) & ~(((last | 32) >= 97) & ((last | 32) <= 122)) & (last != 44) & (last != 46)
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    return upper + 2 * odd + 4 * again


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted feature numbers of each text."""
    words = split_words(texts)
    keys = hash_words(words)
    data, bounds = text_bytes(texts)
    seen = np.zeros(N_FEATURES, bool)
    for i in range(len(texts)):
        for low in range(bounds[i], bounds[i + 1], WINDOW):
            own = data[low:min(low + WINDOW + 2, bounds[i + 1])].astype(np.uint32)
            grams = own[:-2] << 16 | own[1:-1] << 8 | own[2:]
            seen[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)] = True
        at = slice(words.first[i], words.first[i + 1])
        shape = _shapes(data, words.start[at], words.end[at], keys[at]).astype(np.int64) if at.stop > at.start else np.zeros(0, np.int64)
        seen[(1 << GRAM_BITS) + (shape[:-2] << 6 | shape[1:-1] << 3 | shape[2:])] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float, float]:
    """Feature weights, and slope and offset of the curve from margins to probabilities.

    With one class only, or no rows, every text gets that class's smoothed rate.
    """
    n_good, n_bad = int(good.sum()), int((~good).sum())
    if not n_good or not n_bad:
        return np.zeros(N_FEATURES), 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=N_FEATURES)
              for side in (True, False)]
    ratio = np.log((counts[0] + 1) / (n_good + 2)) - np.log((counts[1] + 1) / (n_bad + 2))
    scaled = [ratio[r] / max(1e-9, np.sqrt((ratio[r] ** 2).sum())) for r in rows]
    label = np.where(good, 1.0, -1.0)
    upper = np.where(good, cost, cost * n_good / n_bad)
    rng = np.random.default_rng(0)
    order = rng.permutation(len(rows))
    held = np.zeros(len(rows), bool)
    held[order[::5]] = True

    def descend(chosen: np.ndarray) -> np.ndarray:
        weight, dual = np.zeros(N_FEATURES + 1), np.zeros(len(rows))
        for _ in range(EPOCHS):
            for i in rng.permutation(chosen):
                r, x = rows[i], scaled[i]
                gradient = label[i] * (weight[r] @ x + weight[-1]) - 1
                new = min(max(dual[i] - gradient / 2, 0.0), upper[i])
                if new != dual[i]:
                    step = (new - dual[i]) * label[i]
                    weight[r] += step * x
                    weight[-1] += step
                    dual[i] = new
        return weight

    weight = descend(np.flatnonzero(~held))
    margin = np.array([weight[rows[i]] @ scaled[i] + weight[-1] for i in np.flatnonzero(held)])
    truth = good[held].astype(float)
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        gap, spread = p - truth, p * (1 - p) + 1e-6
        hessian = np.array([[(spread * margin ** 2).sum() + 1, (spread * margin).sum()],
                            [(spread * margin).sum(), spread.sum() + 1e-3]])
        move = np.linalg.solve(hessian, [(gap * margin).sum() + slope - 1, gap.sum()])
        slope, offset = slope - move[0], offset - move[1]
    return np.stack([ratio, weight[:-1] * ratio]), slope, offset + slope * weight[-1]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in text_chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(low, len(texts)),
                 pa.array([f.astype(np.int32) for f in text_features(texts)], pa.list_(pa.int32()))],
                ["quality", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
    """Fit on rows of ``docs`` with a 0 or 1 in ``labels.quality``, at most about ``max_rows`` of them.

    A doc_id with contradicting labels counts as good only if all say so.
    """
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    total = marked.count()
    picked = marked.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {1_000_000 * max_rows / max(1, total)}"))
    table = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")
             .mapInArrow(_features, "quality int, features array<int>").toArrow())
    values = [np.asarray(x.values) for x in table["features"]]
    good = table["quality"].to_numpy() == 1
    order = sorted(range(len(values)), key=lambda i: (good[i], len(values[i]), values[i].tobytes()))
    return fit([values[i] for i in order], good[order])


def score_quality(docs: DataFrame, model, name: str = "score") -> DataFrame:
    """Add column ``name``, the probability that a text is good, to every row. Null and empty texts count alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = shared.value
        for batch in batches:
            for low, texts in text_chunks(batch.column("text")):
                margins = np.zeros(len(texts))
                if weights.ndim == 2:
                    for i, found in enumerate(text_features(texts)):
                        ratio, weight = weights[:, found]
                        margins[i] = weight.sum() / max(1e-9, np.sqrt((ratio ** 2).sum()))
                scores = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
                rows = batch.slice(low, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*rows.schema.names, name])

    rows = docs.drop(name)
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(name, DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; every fifth by checksum of its id is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit_quality(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
