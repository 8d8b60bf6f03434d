"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node; stored, so that joins with it can split hot nodes."""
    return stored(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Args:
        links: Columns a and b, one row per link. Direction, repeats and loops do not matter.

    Returns:
        node, label, for each node with a link to another node except those that
        are labels themselves. No links give an empty table.

    Every round hangs neighbours on the smallest node near them. The number of
    rounds follows the logarithm of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = stored(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .distinct(), "large-star")
        low = _lowest(large)
        edges = stored(large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(low).distinct(), "small-star")
    return edges.toDF("node", "label")
