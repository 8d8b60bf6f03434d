"""Prepare training text: drop poor documents and near copies, mix the sources, and tokenize.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` applies
them in order and writes each result as Parquet for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.near_duplicates import one_per_group
from fareflow.llm.quality_classifier import THRESHOLD, fit_quality, score_quality
from fareflow.llm.source_mix import mixed_documents
from fareflow.llm.storage import documents, stored
from fareflow.llm.token_ids import encode_texts, read_tokenizer
from fareflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= THRESHOLD).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids and the text they decode to."""
    return encode_texts(docs, read_tokenizer())


STAGES = [("quality", keep_good), ("near copies", drop_near_copies), ("mix", mix), ("tokens", tokenize)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
