"""Tables of the text collection, and work tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.session import scratch_path
from fareflow.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it from there.

    Later steps then start from files that outlive any executor. The files stay
    until the owner of the checkpoint folder empties it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
