"""Hypothesis tests and approximate distribution summaries of trip amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.hypothesis import shapiro_wilk_test, spearman_test
from fareflow.sources import tables

MEASURES = ["n_passengers", "duration_min", "tip", "total_amount"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
DECILE_PROBS = [round(0.1 * i, 1) for i in range(1, 10)]


def fare_normality_test(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk test of total_amount over all trips."""
    return shapiro_wilk_test(tables.trips(spark, folder), "total_amount")


def normality_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk test of total_amount within each pickup zone."""
    t = tables.trips(spark, folder).where(F.col("pickup_zone").isNotNull())
    return shapiro_wilk_test(t, "total_amount", groups=["pickup_zone"])


def fare_tip_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of total_amount with tip and its two-sided test."""
    return spearman_test(tables.trips(spark, folder), "total_amount", "tip")


def spearman_matrix(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Spearman tests between every pair of measures, each pair over its own complete rows.

    All pairs come from one scan: each trip row is exploded into one row per
    pair, and the pair label is a group of the grouped test. A pair without
    complete rows has n = 0 and null results.
    """
    cols = columns or MEASURES
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    t = tables.trips(spark, folder)
    long = t.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for a, b in pairs])).alias("p")).select("p.*")
    tested = spearman_test(long, "a", "b", groups=["col_a", "col_b"])
    return (spark.createDataFrame(pairs, "col_a string, col_b string").join(tested, ["col_a", "col_b"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0).cast("long"))))


def _by_probability(q: DataFrame, probs: list[float]) -> DataFrame:
    """One row per probability with its value from the array ``_q``; null if there were no values."""
    return q.select("_q", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "p")).select(
        "p", F.get("_q", F.col("_i")).alias("value"))


def fare_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of total_amount (rank error 1/accuracy), each an input value."""
    t = tables.trips(spark, folder).where(F.col("total_amount").isNotNull()
                                          & ~F.isnan("total_amount"))
    q = t.agg(F.percentile_approx("total_amount", QUANTILE_PROBS, accuracy).alias("_q"))
    return _by_probability(q, QUANTILE_PROBS)


def driver_revenue_deciles_approx(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles of revenue per driver (rank error 1/accuracy)."""
    t = tables.trips(spark, folder).where(F.col("driver_id").isNotNull()
                                          & F.col("total_amount").isNotNull())
    per_driver = t.groupBy("driver_id").agg(F.sum("total_amount").alias("revenue"))
    q = per_driver.agg(F.percentile_approx("revenue", DECILE_PROBS, accuracy).alias("_q"))
    return _by_probability(q, DECILE_PROBS)


def distinct_drivers_per_zone_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per pickup zone (relative sd ``rsd``)."""
    t = tables.trips(spark, folder).where(F.col("pickup_zone").isNotNull()
                                          & F.col("driver_id").isNotNull())
    return t.groupBy("pickup_zone").agg(
        F.greatest(F.approx_count_distinct("driver_id", rsd), F.lit(1)).cast("long").alias("approx_drivers"))
