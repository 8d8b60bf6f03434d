"""Mix sources to target weights with Sainte-Laguë block quotas.

Each output shard holds the same number of equal-token blocks. They go to
sources by the highest quotients target / (2k + 1), so all shards have the same
whole quotas. A source's documents stand in a seeded order and are cut into
blocks. Its blocks are dealt to the shards in another seeded order, again from
the first once all are used, until every shard has its quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.running_totals import running_totals
from fareflow.llm.storage import documents, stored

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
SHARDS = 8
# Blocks in a shard for each source on average; a quota is then within about 0.5% of its target.
BLOCKS_PER_SOURCE = 500


def word_count(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Share the total size among sources by weight, at most ``most`` times a source's own size.

    ``sizes`` has source and source_size. Sources in code-point order, null
    last, take the weights in turn. Adds weight, target and capped.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*map(F.lit, weights))
    weighed = sizes.withColumn("weight", F.get(listed, (F.row_number().over(turn) - 1) % len(weights)))
    weighed = weighed.withColumn("_cap", most * F.col("source_size"))
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    levels = weighed.withColumn("_level", level)
    held = F.when(F.col("_cap") >= F.col("_level") * F.col("weight"), F.col("_level"))
    return (levels.withColumn("_level", F.max(held).over(everything))
            .withColumn("capped", F.col("_cap") <= F.col("_level") * F.col("weight"))
            .withColumn("target", F.when(F.col("capped"), F.col("_cap").cast("double"))
                        .otherwise(F.col("_level") * F.col("weight")))
            .drop("_cap", "_level"))


def block_quotas(targets: DataFrame, blocks_per_source: int = BLOCKS_PER_SOURCE) -> DataFrame:
    """Add ``width``, the words of a block, ``n_blocks``, and ``quota``, the blocks each source gives to all shards.

    Capped sources are one block, given ``MOST_PASSES`` times, which is their
    target. All others share the blocks of a shard by highest quotients.
    """
    free = targets.where("NOT capped")
    n_free, left = free.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    width = max(1, round(left / (SHARDS * blocks_per_source * max(1, n_free))))
    in_shard = max(1, round(left / width / SHARDS))
    seats = F.ceil(F.col("target") * 2 * in_shard / F.lit(left or 1.0)).cast("int")
    quotients = free.select("source", F.explode(F.sequence(F.lit(0), seats)).alias("k"), "target").select(
        "source", (F.col("target") / (2 * F.col("k") + 1)).alias("quotient"))
    won = (quotients.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last()).limit(in_shard)
           .groupBy(F.col("source").alias("_source")).agg((SHARDS * F.count("*")).alias("_won")))
    cut = targets.withColumn("width", F.when(F.col("capped"), F.greatest("source_size", F.lit(1))).otherwise(F.lit(width)))
    cut = cut.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.col("width"))))
    most = MOST_PASSES * F.col("n_blocks")
    return cut.join(won, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "quota", F.when(F.col("capped"), most).otherwise(F.least(F.coalesce("_won", F.lit(0)), most))).drop("_source", "_won")


def dealt_blocks(quotas: DataFrame, seed: int = 0) -> DataFrame:
    """Every block of every source: how often it is in the mix, the shard of its first copy, and the words before it.

    Returns _source, _block, times, shard (null if the block is not in the mix)
    and words_before, what the source's earlier blocks give to the mix.
    """
    blocks = quotas.select("source", "width", "n_blocks", "quota", F.explode(F.expr("sequence(0, n_blocks - 1)")).alias("block"))
    seeded = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    turn = F.row_number().over(seeded) - 1
    times = F.greatest(F.lit(0), F.ceil((F.col("quota") - F.col("turn")) / F.col("n_blocks")))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("turn", turn).withColumn("times", times).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "times",
        F.when(F.col("times") > 0, F.col("turn") % SHARDS).cast("int").alias("shard"),
        F.coalesce(F.sum(F.col("times") * F.col("width")).over(earlier), F.lit(0)).alias("words_before"))


def mix_sources(rows: DataFrame, size: str, by: list[str], seed: int = 0) -> DataFrame:
    """Add source_size, target, ``taken`` and ``shard``.

    ``taken`` counts the words of a row in the mix, with repeats. ``shard`` is
    where the first copy of the row's first block goes, null if that block is left out.

    ``rows`` needs source and a long ``size`` without nulls; the ``by`` columns
    fix the seeded order. Columns with the names of the results are replaced. A
    row is taken at most ``MOST_PASSES`` times, and in part where it crosses the
    edge of a block. Rows of size 0 take 0.
    """
    rows = rows.drop(*{"source_size", "target", "taken", "shard"} - {size, *by})
    sizes = stored(rows.groupBy("source").agg(F.sum(size).alias("source_size")), "source-sizes")
    quotas = stored(block_quotas(source_targets(sizes)), "source-quotas")
    blocks = stored(dealt_blocks(quotas, seed), "source-blocks")
    own = quotas.select(F.col("source").alias("_source"), "source_size", "target", "width", "n_blocks")
    joined = running_totals(rows, size, by, ["source"], seed).join(
        own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    joined = joined.withColumns({"_low": F.col("size_before"), "_high": F.col("size_before") + F.col(size)})
    for edge in ("_low", "_high"):
        # The words that the source gives to the mix up to this edge of the row.
        block = F.least(F.expr(f"{edge} div width"), F.col("n_blocks") - 1)
        given = F.col("words_before") + F.col("times") * (F.col(edge) - F.col("_block") * F.col("width"))
        found = joined.join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (block == F.col("_block")))
        joined = found.withColumns({f"{edge}_given": given, f"{edge}_shard": F.col("shard")}).drop(*blocks.columns)
    return joined.select(*rows.columns, "source_size", "target", (F.col("_high_given") - F.col("_low_given")).cast("long").alias("taken"),
                         F.col("_low_shard").alias("shard"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its taken words fill it, rounded. Documents without words stay once.

    Only sizes and hashes go through the mix. The texts are shuffled once, to
    meet their number of copies; of equal rows, one stands for the copies of all.
    """
    whole = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]
    keys = ["_row_0", "_row_1"]
    keyed = docs.withColumns({key: F.xxhash64(F.lit(seed), *whole) for seed, key in enumerate(keys)})
    rows = keyed.select(*keys, "doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    times = (mix_sources(rows, "size", ["doc_id", "text_hash"]).groupBy(*keys).agg(F.sum(copies).cast("int").alias("_times"))
             .where("_times > 0"))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (keyed.join(times, keys).withColumn("_first", first).where("_first = 1")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the mix of all sources."""
    rows = documents(spark, folder).select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
    return mix_sources(rows, "size", ["doc_id", "text_hash"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard")
