"""Cut a table into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.running_totals import running_totals
from fareflow.llm.storage import documents

ROW_BYTES = 16


def shard_by_bytes(rows: DataFrame, n_shards: int, size: str, by: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot``, the row's place in its shard from 0.

    Rows stand in a seeded order fixed by the ``by`` columns. A row goes to the
    shard in which its middle byte falls, so every shard is within one row of an
    equal share. Equal rows, ties and hot groups are spread like all others.
    Sizes must be positive longs. An empty table gives an empty table.
    """
    total = rows.agg(F.sum(size)).first()[0] or 1
    counted = running_totals(rows, size, by, seed=seed)
    middle = (2 * F.col("size_before") + F.col(size)).cast("decimal(38,0)")
    dealt = counted.withColumn("shard", F.floor(middle * n_shards / (2 * total)).cast("int"))
    starts = dealt.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return dealt.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("rows_before") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Assign all documents to shards of equal bytes: the text's UTF-8 bytes plus a fixed cost per row."""
    rows = documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_by_bytes(rows, n_shards, "size", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
