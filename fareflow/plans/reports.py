"""The exploration job: earnings by driver, gender and day type, zone rankings, tip
matrices and two hypothesis tests over one trip table, as one long-form result.

Every section reads the trip table through its own column-pruned scan (cheaper
at scale than caching every column), and all sections are combined with
``unionByName`` into (section, key, metric, value) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import day_category
from fareflow.operators.hypothesis import shapiro_wilk_test, spearman_test
from fareflow.plans.earnings import NIGHT, avg_amount_by, top_zone_per_segment_of, zone_revenue_ranking_of
from fareflow.plans.tips import tip_matrix
from fareflow.operators.pivot import round_half_even
from fareflow.sources import tables


def _long(df: DataFrame, section: str, key, metrics: list[str]) -> DataFrame:
    """(section, key, metric, value) rows: one per metric of each input row."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"),
                     F.explode(pairs).alias("_m")).select("section", "key", "_m.metric", "_m.value")


def exploration(trips: DataFrame) -> DataFrame:
    """All exploration sections of one trip table in long form."""
    night = avg_amount_by(trips.where(F.col("pickup_time") == NIGHT), "driver_id")
    gender = avg_amount_by(trips, "gender")
    days = avg_amount_by(trips.select(day_category("trip_date").alias("day_category"), "total_amount"),
                         "day_category")
    ranking = zone_revenue_ranking_of(trips)
    segments = top_zone_per_segment_of(trips)
    mean_tip = tip_matrix(trips, "mean", "mean_tip").withColumn("mean_tip", round_half_even(F.col("mean_tip")))
    count_tip = tip_matrix(trips, "count", "n_tips")
    pair_key = F.concat_ws("->", F.col("pickup_zone").cast("string"), F.col("dropoff_zone").cast("string"))
    normal = shapiro_wilk_test(trips, "total_amount")
    spear = spearman_test(trips, "total_amount", "tip")
    parts = [
        _long(night, "night_avg_by_driver", F.col("driver_id"), ["avg_amount"]),
        _long(gender, "avg_amount_by_gender", F.col("gender"), ["avg_amount"]),
        _long(days, "avg_amount_by_day_category", F.col("day_category"), ["avg_amount"]),
        _long(ranking, "zone_revenue_ranking", F.col("pickup_zone"), ["revenue", "rank_no"]),
        _long(segments, "top_zone_per_segment", F.concat_ws("/", "gender", "pickup_time"),
              ["pickup_zone", "revenue"]),
        _long(mean_tip, "tip_pivot_mean", pair_key, ["mean_tip"]),
        _long(count_tip, "tip_pivot_count", pair_key, ["n_tips"]),
        _long(normal, "normality_total_amount", F.lit("total_amount"),
              ["n", "statistic", "p_value", "is_normal", "p_reliable"]),
        _long(spear, "spearman_total_amount_tip", F.lit("total_amount,tip"),
              ["n", "statistic", "p_value", "is_dependent"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings, zone rankings, tip matrices and both hypothesis tests as (section, key, metric, value) rows."""
    return exploration(tables.trips(spark, folder))
