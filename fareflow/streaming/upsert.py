"""Keyed upsert tables fed by Structured Streaming micro-batches.

Each micro-batch writes its rows to ``<root>/deltas/batch_id=<id>``, replacing
that folder if the batch is replayed after a failure, so a retried batch is
never applied twice. Readers resolve the table as the latest delta per key
(merge on read).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The file source skips files older than this against the newest one seen. A century skips none.
MAX_FILE_AGE = "36500d"


def delta_path(root: str, batch_id: int) -> str:
    return os.path.join(root, "deltas", f"batch_id={batch_id}")


def write_delta(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(delta_path(root, batch_id))


def read_deltas(spark: SparkSession, root: str) -> DataFrame | None:
    """All deltas with their ``batch_id``; None before the first batch."""
    try:
        return spark.read.parquet(os.path.join(root, "deltas"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_by_key(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch_id per key (null keys are keys too)."""
    rest = [c for c in deltas.columns if c not in keys and c != "batch_id"]
    top = F.max(F.struct("batch_id", *rest)).alias("_top")
    return deltas.groupBy(*keys).agg(top).select(*keys, *[F.col("_top")[c].alias(c) for c in rest])


def upsert_writer(root: str):
    """A foreachBatch function writing each batch as a delta of the table at ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch, root, batch_id)
    return write


def read_upserted(spark: SparkSession, root: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current table: the latest upserted row per key."""
    deltas = read_deltas(spark, root)
    if deltas is None:
        if schema is None:
            raise ValueError(f"no batches under {root}")
        return spark.createDataFrame([], schema)
    return latest_by_key(deltas, keys)
