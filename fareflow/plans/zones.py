"""Zone-level revenue, tip and fare reports.

Trip rows are always aggregated by zone (or zone pair) before any join with
the zone list, so joins and windows only see one row per zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import calendar as cal
from fareflow.sources import tables

ZONE_PAIR = ["pickup_zone", "dropoff_zone"]


def _zone_pairs(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())


def zone_pair_trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, mean fare, mean duration and mean tip per (pickup, drop-off) pair."""
    t = _zone_pairs(tables.trips(spark, folder))
    return t.groupBy(*ZONE_PAIR).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_amount"), F.avg("duration_min").alias("avg_duration"),
        F.avg("tip").alias("avg_tip"))


ZONE_PAIR_TRIP_STATS_SQL = """
SELECT pickup_zone, dropoff_zone, count(*) AS n_trips, sum(total_amount) AS revenue,
       avg(total_amount) AS avg_amount, avg(duration_min) AS avg_duration, avg(tip) AS avg_tip
FROM cab_trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
"""


def zone_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (month, pickup zone) and the zone's rank within the month (ties share)."""
    t = (tables.trips(spark, folder)
         .where(F.col("trip_date").isNotNull() & F.col("pickup_zone").isNotNull()))
    agg = (t.groupBy(cal.year_month("trip_date").alias("month"), "pickup_zone")
           .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    return agg.withColumn("rank_in_month", F.rank().over(w))


ZONE_MONTH_REVENUE_SQL = """
SELECT strftime(trip_date, '%Y-%m') AS month, pickup_zone, count(*) AS n_trips,
       sum(total_amount) AS revenue,
       CAST(rank() OVER (PARTITION BY strftime(trip_date, '%Y-%m')
                         ORDER BY sum(total_amount) DESC NULLS LAST) AS INTEGER) AS rank_in_month
FROM cab_trips WHERE trip_date IS NOT NULL AND pickup_zone IS NOT NULL GROUP BY 1, 2
"""

# grouping_id() of rollup(gender, pickup_time, pickup_zone) for each roll-up level.
_ROLLUP_LEVEL = {0: 0, 1: 1, 3: 2, 7: 3}


def revenue_segment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rolled up over gender, time of day and pickup zone down to the grand total."""
    t = tables.trips(spark, folder)
    g = t.rollup("gender", "pickup_time", "pickup_zone").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("revenue"))
    level = F.create_map(*[F.lit(x) for kv in _ROLLUP_LEVEL.items() for x in kv])
    return g.select("gender", "pickup_time", "pickup_zone",
                    level[F.col("_gid")].cast("int").alias("grouping_level"), "n_trips", "revenue")


REVENUE_SEGMENT_ROLLUP_SQL = """
SELECT gender, pickup_time, pickup_zone,
       CAST(CASE grouping(gender, pickup_time, pickup_zone) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       count(*) AS n_trips, sum(total_amount) AS revenue
FROM cab_trips GROUP BY ROLLUP (gender, pickup_time, pickup_zone)
"""


def tip_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Tips as a share of the fare before tip, per pickup zone."""
    t = (tables.trips(spark, folder)
         .where(F.col("pickup_zone").isNotNull() & F.col("tip").isNotNull()
                & (F.col("total_amount") > 0)))
    agg = t.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("tip").alias("tips"),
        F.sum(F.col("total_amount") - F.col("tip")).alias("fares"))
    return agg.withColumn("tip_share", F.when(F.col("fares") > 0, F.col("tips") / F.col("fares")))


TIP_SHARE_BY_ZONE_SQL = """
SELECT pickup_zone, count(*) AS n_trips, sum(tip) AS tips, sum(total_amount - tip) AS fares,
       CASE WHEN sum(total_amount - tip) > 0 THEN sum(tip) / sum(total_amount - tip) END AS tip_share
FROM cab_trips WHERE pickup_zone IS NOT NULL AND tip IS NOT NULL AND total_amount > 0
GROUP BY pickup_zone
"""


def fare_per_minute_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per minute of driving, per pickup zone (outliers kept)."""
    t = (tables.trips(spark, folder)
         .where(F.col("pickup_zone").isNotNull() & F.col("total_amount").isNotNull()
                & (F.col("duration_min") > 0)))
    agg = t.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
        F.sum(F.col("duration_min").cast("long")).alias("minutes"))
    return agg.withColumn("revenue_per_minute", F.col("revenue") / F.col("minutes"))


FARE_PER_MINUTE_BY_ZONE_SQL = """
SELECT pickup_zone, count(*) AS n_trips, sum(total_amount) AS revenue,
       CAST(sum(duration_min) AS BIGINT) AS minutes, sum(total_amount) / sum(duration_min) AS revenue_per_minute
FROM cab_trips WHERE pickup_zone IS NOT NULL AND total_amount IS NOT NULL AND duration_min > 0
GROUP BY pickup_zone
"""


def gender_gap_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount of exact-'F' trips minus exact-'M' trips, per pickup zone."""
    t = (tables.trips(spark, folder)
         .where(F.col("pickup_zone").isNotNull() & F.col("gender").isin("F", "M")))
    is_f = F.col("gender") == "F"
    is_m = F.col("gender") == "M"
    agg = t.groupBy("pickup_zone").agg(
        F.count(F.when(is_f, 1)).alias("n_f"), F.count(F.when(is_m, 1)).alias("n_m"),
        F.avg(F.when(is_f, F.col("total_amount"))).alias("avg_f"),
        F.avg(F.when(is_m, F.col("total_amount"))).alias("avg_m"))
    return agg.withColumn("gap", F.col("avg_f") - F.col("avg_m"))


GENDER_GAP_BY_ZONE_SQL = """
SELECT pickup_zone, count(*) FILTER (WHERE gender = 'F') AS n_f,
       count(*) FILTER (WHERE gender = 'M') AS n_m,
       avg(total_amount) FILTER (WHERE gender = 'F') AS avg_f,
       avg(total_amount) FILTER (WHERE gender = 'M') AS avg_m,
       avg(total_amount) FILTER (WHERE gender = 'F') - avg(total_amount) FILTER (WHERE gender = 'M') AS gap
FROM cab_trips WHERE pickup_zone IS NOT NULL AND gender IN ('F', 'M') GROUP BY pickup_zone
"""


def top_zone_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` zone pairs with the most revenue (ties by pickup, then drop-off zone).

    Sort plus limit plans as a top-k (TakeOrderedAndProject); only ``k`` rows per
    partition travel, and the numbering runs over the final ``k`` rows.
    """
    t = _zone_pairs(tables.trips(spark, folder)).where(F.col("total_amount").isNotNull())
    agg = t.groupBy(*ZONE_PAIR).agg(F.count(F.lit(1)).alias("n_trips"),
                                    F.sum("total_amount").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


TOP_ZONE_PAIRS_SQL = """
SELECT pickup_zone, dropoff_zone, n_trips, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, pickup_zone, dropoff_zone) AS INTEGER) AS rank_no
FROM (SELECT pickup_zone, dropoff_zone, count(*) AS n_trips, sum(total_amount) AS revenue
      FROM cab_trips
      WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND total_amount IS NOT NULL
      GROUP BY 1, 2)
ORDER BY revenue DESC, pickup_zone, dropoff_zone LIMIT 10
"""


def weekend_premium_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekend amount minus mean weekday amount per pickup zone (null date = weekday)."""
    t = tables.trips(spark, folder).where(F.col("pickup_zone").isNotNull())
    wknd = cal.day_category("trip_date") == "Weekend"
    agg = t.groupBy("pickup_zone").agg(
        F.avg(F.when(wknd, F.col("total_amount"))).alias("avg_weekend"),
        F.avg(F.when(~wknd, F.col("total_amount"))).alias("avg_weekday"))
    return agg.withColumn("premium", F.col("avg_weekend") - F.col("avg_weekday"))


WEEKEND_PREMIUM_BY_ZONE_SQL = """
SELECT pickup_zone,
       avg(total_amount) FILTER (WHERE coalesce(dayofweek(trip_date) IN (0, 6), false)) AS avg_weekend,
       avg(total_amount) FILTER (WHERE NOT coalesce(dayofweek(trip_date) IN (0, 6), false)) AS avg_weekday,
       avg(total_amount) FILTER (WHERE coalesce(dayofweek(trip_date) IN (0, 6), false))
         - avg(total_amount) FILTER (WHERE NOT coalesce(dayofweek(trip_date) IN (0, 6), false)) AS premium
FROM cab_trips WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone
"""


def _revenue_by_pickup_zone(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("pickup_zone").isNotNull())
            .groupBy(F.col("pickup_zone").alias("zone_id"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
                 F.count("total_amount").alias("n_amounts")))


def named_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per listed zone with its name, district and revenue per square kilometre."""
    z = tables.zones(spark, folder)
    per_zone = _revenue_by_pickup_zone(tables.trips(spark, folder))
    j = z.join(per_zone, "zone_id", "left")
    return j.select("zone_id", "zone_name", "district",
                    F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"), "revenue",
                    (F.col("revenue") / F.col("area_km2")).alias("revenue_per_km2"))


NAMED_ZONE_REVENUE_SQL = """
SELECT z.zone_id, z.zone_name, z.district, coalesce(t.n_trips, 0) AS n_trips, t.revenue,
       t.revenue / z.area_km2 AS revenue_per_km2
FROM cab_zones z LEFT JOIN (
  SELECT pickup_zone, count(*) AS n_trips, sum(total_amount) AS revenue
  FROM cab_trips GROUP BY pickup_zone) t ON t.pickup_zone = z.zone_id
"""


def district_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per district, rolling listed pickup zones up through the zone list."""
    z = tables.zones(spark, folder)
    per_zone = _revenue_by_pickup_zone(tables.trips(spark, folder))
    j = z.join(per_zone, "zone_id", "left")
    return (j.groupBy("district")
            .agg(F.count(F.lit(1)).alias("n_zones"),
                 F.coalesce(F.sum("n_trips"), F.lit(0)).cast("long").alias("n_trips"),
                 F.sum("revenue").alias("revenue"),
                 (F.sum("revenue") / F.sum("n_amounts")).alias("avg_amount")))


DISTRICT_REVENUE_SQL = """
WITH zt AS (SELECT z.district, z.zone_id, t.total_amount, t.pickup_zone
            FROM cab_zones z LEFT JOIN cab_trips t ON t.pickup_zone = z.zone_id)
SELECT district, count(DISTINCT zone_id) AS n_zones, count(pickup_zone) AS n_trips,
       sum(total_amount) AS revenue, avg(total_amount) AS avg_amount
FROM zt GROUP BY district
"""


def unknown_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per pickup or drop-off zone value that is not in the zone list."""
    t = tables.trips(spark, folder)
    known = tables.zones(spark, folder).select(F.col("zone_id").alias("zone_value"))
    counts = (t.select(F.explode(F.array(
                  F.struct(F.lit("pickup_zone").alias("column_name"), F.col("pickup_zone").alias("zone_value")),
                  F.struct(F.lit("dropoff_zone").alias("column_name"), F.col("dropoff_zone").alias("zone_value"))
              )).alias("z"))
              .select("z.column_name", "z.zone_value")
              .where(F.col("zone_value").isNotNull())
              .groupBy("column_name", "zone_value").agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(known, "zone_value", "left_anti").select("column_name", "zone_value", "n_rows")


UNKNOWN_ZONE_TRIPS_SQL = """
SELECT column_name, zone_value, count(*) AS n_rows FROM (
  SELECT 'pickup_zone' AS column_name, pickup_zone AS zone_value FROM cab_trips
  UNION ALL SELECT 'dropoff_zone', dropoff_zone FROM cab_trips) u
WHERE zone_value IS NOT NULL AND zone_value NOT IN (SELECT zone_id FROM cab_zones)
GROUP BY 1, 2
"""


def top_drivers_per_zone(spark: SparkSession, folder: str, k: int = 3,
                         salt_buckets: int = 64) -> DataFrame:
    """The ``k`` highest-earning drivers per pickup zone, ties included.

    A driver in a zone's top ``k`` (rank = 1 + drivers with strictly more
    revenue) is also in the top ``k`` of any subset of the zone's drivers that
    contains it. So drivers are first ranked within (zone, driver-hash bucket)
    and only those survivors are ranked per zone: a zone with millions of
    drivers never lands whole in one task.
    """
    t = (tables.trips(spark, folder)
         .where(F.col("pickup_zone").isNotNull() & F.col("driver_id").isNotNull()
                & F.col("total_amount").isNotNull()))
    per_driver = t.groupBy("pickup_zone", "driver_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))
    bucket = F.pmod(F.xxhash64("driver_id"), F.lit(salt_buckets))
    local = Window.partitionBy("pickup_zone", "_b").orderBy(F.col("revenue").desc())
    survivors = (per_driver.withColumn("_b", bucket)
                 .withColumn("_r", F.rank().over(local)).where(F.col("_r") <= k))
    zone_w = Window.partitionBy("pickup_zone").orderBy(F.col("revenue").desc())
    return (survivors.withColumn("rank_no", F.rank().over(zone_w)).where(F.col("rank_no") <= k)
            .select("pickup_zone", "driver_id", "n_trips", "revenue", "rank_no"))


TOP_DRIVERS_PER_ZONE_SQL = """
SELECT pickup_zone, driver_id, n_trips, revenue, rank_no FROM (
  SELECT pickup_zone, driver_id, count(*) AS n_trips, sum(total_amount) AS revenue,
         CAST(rank() OVER (PARTITION BY pickup_zone ORDER BY sum(total_amount) DESC) AS INTEGER) AS rank_no
  FROM cab_trips
  WHERE pickup_zone IS NOT NULL AND driver_id IS NOT NULL AND total_amount IS NOT NULL
  GROUP BY 1, 2)
WHERE rank_no <= 3
"""


def fare_outliers_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips outside their pickup zone's interquartile fences (1.5 IQR beyond q1 and q3).

    Quartiles are exact, linearly interpolated percentiles. Spark's
    ``percentile`` aggregate keeps a value-to-count map per zone, so memory
    grows with distinct amounts, not rows, and merges partially before the
    shuffle. The per-zone fences (one row per zone) join back to the trips.
    """
    t = (tables.trips(spark, folder)
         .where(F.col("pickup_zone").isNotNull() & F.col("total_amount").isNotNull()))
    q = t.groupBy("pickup_zone").agg(
        F.percentile("total_amount", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    fences = q.select(
        "pickup_zone",
        (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("lower_fence"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_fence"))
    return (t.join(fences, "pickup_zone")
            .where((F.col("total_amount") < F.col("lower_fence"))
                   | (F.col("total_amount") > F.col("upper_fence")))
            .select("trip_id", "recorded_at", "pickup_zone", "total_amount",
                    "lower_fence", "upper_fence"))


FARE_OUTLIERS_BY_ZONE_SQL = """
WITH f AS (
  SELECT pickup_zone,
         quantile_cont(total_amount, 0.25) - 1.5 * (quantile_cont(total_amount, 0.75)
           - quantile_cont(total_amount, 0.25)) AS lower_fence,
         quantile_cont(total_amount, 0.75) + 1.5 * (quantile_cont(total_amount, 0.75)
           - quantile_cont(total_amount, 0.25)) AS upper_fence
  FROM cab_trips WHERE pickup_zone IS NOT NULL AND total_amount IS NOT NULL GROUP BY pickup_zone)
SELECT t.trip_id, t.recorded_at, t.pickup_zone, t.total_amount, f.lower_fence, f.upper_fence
FROM cab_trips t JOIN f USING (pickup_zone)
WHERE t.total_amount IS NOT NULL AND (t.total_amount < f.lower_fence OR t.total_amount > f.upper_fence)
"""
