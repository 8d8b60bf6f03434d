"""Publish trips as open data in which no driver can be singled out by when and where they drove."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import norm_pickup_time
from fareflow.plans.history import latest_deliveries
from fareflow.session import scratch_path
from fareflow.sources import tables

PLACE_AND_TIME = ["period", "pickup_zone", "dropoff_zone", "pickup_time"]
FIGURES = ["n_passengers", "duration_min", "tip", "total_amount"]
# How each level blurs the trips that the levels before could not release.
LEVELS = [
    {"period": "date_format(trip_date, 'yyyy-MM-dd')"},
    {"period": "date_format(trip_date, 'yyyy-MM')"},
    {"period": "date_format(trip_date, 'yyyy-MM')", "dropoff_zone": "CAST(NULL AS INT)"},
]
WITHHELD = 0


def shared_by_drivers(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Add ``shared``: whether at least ``k`` different drivers have the row's keys (null equals null)."""
    groups = rows.groupBy(*keys).agg((F.count_distinct("driver_id") >= k).alias("shared")).alias("groups")
    rows = rows.alias("rows")
    same = reduce(and_, [F.col(f"rows.{c}").eqNullSafe(F.col(f"groups.{c}")) for c in keys])
    return rows.join(groups, same).select("rows.*", "groups.shared")


def blur_levels(trips: DataFrame, k: int = 5) -> DataFrame:
    """Every trip with the ``level`` that releases it, 1 to 3, or 0 if it is withheld.

    The first four columns are blurred as that level asks. Each level is written
    to the work folder, so the next one reads only the trips that are left.
    """
    spark = trips.sparkSession
    work = scratch_path(spark, "trip-release")
    left = latest_deliveries(trips).select(
        "driver_id", "trip_date", "pickup_zone", "dropoff_zone", norm_pickup_time("pickup_time").alias("pickup_time"), *FIGURES)
    released = []
    for level, blurred in enumerate(LEVELS, 1):
        path = f"{work}/level_{level}"
        judged = shared_by_drivers(left.withColumns({c: F.expr(e) for c, e in blurred.items()}), PLACE_AND_TIME, k)
        judged.write.parquet(path)
        stored = spark.read.schema(judged.schema).parquet(path)
        released.append(stored.where("shared").withColumn("level", F.lit(level)))
        left = stored.where("NOT shared").drop("shared")
    parts = [*released, left.withColumn("level", F.lit(WITHHELD))]
    return reduce(DataFrame.unionByName, [p.select(*PLACE_AND_TIME, *FIGURES, "level") for p in parts])


def write_release(trips: DataFrame, out_path: str, k: int = 5) -> DataFrame:
    """Write the released trips to ``out_path`` and return the number of trips per level (0: withheld)."""
    levels = blur_levels(trips, k)
    levels.where(F.col("level") != WITHHELD).drop("level").write.mode("overwrite").parquet(out_path)
    return levels.groupBy("level").agg(F.count("*").alias("n_trips"))


def trip_public_release(spark: SparkSession, folder: str) -> DataFrame:
    """The trips that can be published: each combination of period, zones and time of day comes from five drivers or more."""
    return blur_levels(tables.trips(spark, folder)).where(F.col("level") != WITHHELD).drop("level")


TRIP_PUBLIC_RELEASE_SQL = """
WITH latest AS (
  SELECT * FROM cab_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC,
    driver_id DESC NULLS LAST, gender DESC NULLS LAST, pickup_zone DESC NULLS LAST,
    dropoff_zone DESC NULLS LAST, n_passengers DESC NULLS LAST, trip_date DESC NULLS LAST,
    pickup_time DESC NULLS LAST, duration_min DESC NULLS LAST, tip DESC NULLS LAST,
    total_amount DESC NULLS LAST) = 1),
t AS (
  SELECT * REPLACE (CASE lower(trim(pickup_time)) WHEN 'day' THEN 'Day' WHEN 'night' THEN 'Night' END AS pickup_time),
         strftime(trip_date, '%Y-%m-%d') AS day, strftime(trip_date, '%Y-%m') AS month FROM latest),
one AS (SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY day, pickup_zone, dropoff_zone, pickup_time) AS n1 FROM t),
two AS (SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY month, pickup_zone, dropoff_zone, pickup_time) AS n2 FROM one WHERE n1 < 5),
three AS (SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY month, pickup_zone, pickup_time) AS n3 FROM two WHERE n2 < 5)
SELECT day AS period, pickup_zone, dropoff_zone, pickup_time, n_passengers, duration_min, tip, total_amount FROM one WHERE n1 >= 5
UNION ALL SELECT month, pickup_zone, dropoff_zone, pickup_time, n_passengers, duration_min, tip, total_amount FROM two WHERE n2 >= 5
UNION ALL SELECT month, pickup_zone, NULL, pickup_time, n_passengers, duration_min, tip, total_amount FROM three WHERE n3 >= 5
"""
