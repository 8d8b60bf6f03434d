"""Pickup-by-drop-off zone matrices of tips, in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.pivot import pivot_long, round_half_even
from fareflow.sources import tables

ROW, COL = "pickup_zone", "dropoff_zone"


def tip_matrix(trips: DataFrame, agg: str, out: str) -> DataFrame:
    """One tip aggregate per (pickup zone, drop-off zone) cell; count cells keep zeros."""
    return pivot_long(trips, ROW, COL, "tip", agg, out=out, keep_empty=(agg == "count"))


def tip_pivot_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip per zone pair, rounded to cents with halves to even."""
    m = tip_matrix(tables.trips(spark, folder), "mean", "mean_tip")
    return m.withColumn("mean_tip", round_half_even(F.col("mean_tip")))


TIP_PIVOT_MEAN_SQL = """
SELECT pickup_zone, dropoff_zone, round_even(avg(tip) * 100, 0) / 100 AS mean_tip
FROM cab_trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND tip IS NOT NULL
GROUP BY 1, 2
"""


def tip_pivot_count(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded (non-null) tips per zone pair that occurs; a pair with only null tips counts 0."""
    return tip_matrix(tables.trips(spark, folder), "count", "n_tips")


TIP_PIVOT_COUNT_SQL = """
SELECT pickup_zone, dropoff_zone, count(tip) AS n_tips
FROM cab_trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2
"""


def tip_pivot_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median tip per zone pair, rounded to cents with halves to even."""
    m = tip_matrix(tables.trips(spark, folder), "median", "median_tip")
    return m.withColumn("median_tip", round_half_even(F.col("median_tip")))


TIP_PIVOT_MEDIAN_SQL = """
SELECT pickup_zone, dropoff_zone, round_even(quantile_cont(tip, 0.5) * 100, 0) / 100 AS median_tip
FROM cab_trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND tip IS NOT NULL
GROUP BY 1, 2
"""


def tip_pivot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, extremes, sample spread and distinct tip values per zone pair (unrounded)."""
    t = (tables.trips(spark, folder)
         .where(F.col(ROW).isNotNull() & F.col(COL).isNotNull() & F.col("tip").isNotNull()))
    return t.groupBy(ROW, COL).agg(
        F.count("tip").alias("n_tips"), F.sum("tip").alias("sum_tip"),
        F.min("tip").alias("min_tip"), F.max("tip").alias("max_tip"),
        F.stddev_samp("tip").alias("std_tip"), F.var_samp("tip").alias("var_tip"),
        F.count_distinct("tip").alias("n_distinct"))


TIP_PIVOT_STATS_SQL = """
SELECT pickup_zone, dropoff_zone, count(tip) AS n_tips, sum(tip) AS sum_tip, min(tip) AS min_tip,
       max(tip) AS max_tip, stddev_samp(tip) AS std_tip, var_samp(tip) AS var_tip,
       count(DISTINCT tip) AS n_distinct
FROM cab_trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND tip IS NOT NULL
GROUP BY 1, 2
"""
