"""Vectors packed in blocks, so that a search compares matrices and not rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def finite_vectors(rows: DataFrame, *kept: str) -> DataFrame:
    """vec_id, embedding (doubles), length and ``kept`` columns of rows whose vector has finite components only."""
    return (rows.where("embedding IS NOT NULL AND size(embedding) > 0 AND vec_id IS NOT NULL")
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *kept)
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .withColumn("length", F.size("embedding")))


def packed(vectors: DataFrame, keys: list[str], name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of about ``block_rows`` vectors that agree in ``keys``: the keys, ``name``_ids and flat ``name``_values.

    Rows are dealt by a hash of their id, so many equal vectors fill many blocks.
    """
    counts = vectors.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
    dealt = vectors.join(F.broadcast(counts), keys).withColumn("_block", F.expr("pmod(xxhash64(vec_id), _blocks)"))
    return dealt.groupBy(*keys, "_block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows")).select(
        *keys, F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.embedding").alias(f"{name}_values"))


def block(batch: pa.RecordBatch, name: str, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of one packed block."""
    ids = batch.column(f"{name}_ids")[row].values.to_numpy()
    return ids, batch.column(f"{name}_values")[row].values.to_numpy().reshape(len(ids), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, largest first, ties to smaller ids."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of the rows (query_id, vec_id, score) found for each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
