"""Blocks, shards and column names of the source mix."""

import re

from pyspark.sql import functions as F

from fareflow.llm.source_mix import (
    SHARDS, block_quotas, dealt_blocks, mix_sources, mixed_documents, source_targets, word_count)


def test_blocks_fill_shards_with_equal_quotas(spark):
    sizes = spark.createDataFrame([("a", 90_000), ("b", 400_000), (None, 2_000)], "source string, source_size long")
    quotas = block_quotas(source_targets(sizes))
    # A block's copies follow each other at a distance of all blocks of its source.
    blocks = dealt_blocks(quotas).toPandas()
    for row in quotas.collect():
        own = blocks[blocks._source.isna() if row.source is None else blocks._source == row.source]
        assert own.times.sum() == row.quota and own.times.max() - own.times.min() <= 1 and own.times.max() <= 3
        assert row.capped or row.quota % SHARDS == 0
        assert abs(row.quota * row.width - row.target) <= 0.005 * row.target


def test_mix_meets_targets_and_replaces_columns(spark):
    rows = spark.range(4000).select(
        "id", F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "warm").alias("source"),
        F.when(F.col("id") == 5, 30_000).otherwise(F.col("id") % 90).cast("long").alias("size"), F.lit("own").alias("target"))
    out = mix_sources(rows, "size", ["id"]).toPandas()
    assert len(out) == 4000 and (out.taken <= 3 * out["size"]).all() and (out.taken >= 0).all()
    for _, own in out.fillna({"source": "none"}).groupby("source"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 0.01 * own.target.iloc[0]
    assert set(out["shard"].dropna()) == set(range(SHARDS))


def test_mixed_texts_are_shuffled_once(spark, capsys):
    # Made-up documents, each of them there twice, some without an id or a source.
    docs = spark.range(600).select(
        F.when(F.col("id") % 50 > 0, F.col("id") % 300).alias("doc_id"), F.concat(F.lit("a few words "), F.col("id") % 300).alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("web")).alias("source"))
    mixed = mixed_documents(docs)
    mixed.explain("formatted")
    moved = re.findall(r"Exchange\s*\nInput \[\d+\]: \[[^\n]*\btext#", capsys.readouterr().out)
    assert len(moved) == 1 and mixed.columns == docs.columns
    rows = docs.withColumns({"size": word_count("text"), "text_hash": F.xxhash64("text")})
    taken = mix_sources(rows, "size", ["doc_id", "text_hash"])
    assert mixed.count() == taken.agg(F.sum(F.round(F.col("taken") / F.col("size")))).first()[0]
