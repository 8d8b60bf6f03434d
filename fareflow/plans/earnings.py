"""Earnings by driver, gender, day type and calendar period.

All jobs here are one or two hash aggregations over the trip table. Spark's
partial (map-side) aggregation collapses the rows of a hot key, such as the
pooled fleet account, before the shuffle, so skew costs nothing here. Windows
only ever run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import calendar as cal
from fareflow.sources import tables

NIGHT = "Night"


def avg_amount_by(trips: DataFrame, key: str) -> DataFrame:
    """Mean total amount for each raw value of ``key``; null is a group of its own."""
    return trips.groupBy(key).agg(F.avg("total_amount").alias("avg_amount"))


def night_avg_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Average amount per night trip of each driver (exact, case-sensitive 'Night')."""
    t = tables.trips(spark, folder).where(F.col("pickup_time") == NIGHT)
    return avg_amount_by(t, "driver_id")


NIGHT_AVG_BY_DRIVER_SQL = """
SELECT driver_id, avg(total_amount) AS avg_amount
FROM cab_trips WHERE pickup_time = 'Night' GROUP BY driver_id
"""


def avg_amount_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Average amount for each gender value exactly as recorded."""
    return avg_amount_by(tables.trips(spark, folder), "gender")


AVG_AMOUNT_BY_GENDER_SQL = """
SELECT gender, avg(total_amount) AS avg_amount FROM cab_trips GROUP BY gender
"""


def with_day_category(trips: DataFrame, date_column: str = "trip_date") -> DataFrame:
    """Add ``day_of_week`` (1 = Sunday) and ``day_category``; drop the date column."""
    return (trips
            .withColumn("day_of_week", cal.day_of_week(date_column))
            .withColumn("day_category", cal.day_category(date_column))
            .drop(date_column))


def trip_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip tagged with its weekday number and Weekend/Weekdays label, date dropped."""
    return with_day_category(tables.trips(spark, folder))


TRIP_DAY_CATEGORY_SQL = """
SELECT trip_id, driver_id, gender, pickup_zone, dropoff_zone, n_passengers, pickup_time,
       duration_min, tip, total_amount, recorded_at,
       CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekdays' END AS day_category
FROM cab_trips
"""


def avg_amount_by_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average amount on weekends and on weekdays (a null date counts as a weekday)."""
    t = tables.trips(spark, folder).select(
        cal.day_category("trip_date").alias("day_category"), "total_amount")
    return avg_amount_by(t, "day_category")


AVG_AMOUNT_BY_DAY_CATEGORY_SQL = """
SELECT CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekdays' END AS day_category,
       avg(total_amount) AS avg_amount
FROM cab_trips GROUP BY 1
"""


def driver_nightly_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over nights of each driver's nightly total, plus the per-trip mean.

    Two aggregations: (driver, date) nights first, then drivers. The first
    one's partial aggregation absorbs hot drivers.
    """
    t = (tables.trips(spark, folder)
         .where((F.col("pickup_time") == NIGHT) & F.col("driver_id").isNotNull()
                & F.col("trip_date").isNotNull() & F.col("total_amount").isNotNull()))
    nights = (t.groupBy("driver_id", "trip_date")
              .agg(F.sum("total_amount").alias("night_total"), F.count(F.lit(1)).alias("n")))
    return (nights.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("n_nights"),
                 F.sum("n").alias("night_trips"),
                 F.avg("night_total").alias("avg_per_night"),
                 (F.sum("night_total") / F.sum("n")).alias("avg_per_trip")))


DRIVER_NIGHTLY_EARNINGS_SQL = """
SELECT driver_id, count(*) AS n_nights, sum(n) AS night_trips,
       avg(night_total) AS avg_per_night, sum(night_total) / sum(n) AS avg_per_trip
FROM (SELECT driver_id, trip_date, sum(total_amount) AS night_total, count(*) AS n
      FROM cab_trips
      WHERE pickup_time = 'Night' AND driver_id IS NOT NULL AND trip_date IS NOT NULL
        AND total_amount IS NOT NULL
      GROUP BY driver_id, trip_date)
GROUP BY driver_id
"""


def driver_earnings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-driver trips, revenue, tips, night trips and active date range."""
    t = tables.trips(spark, folder).where(F.col("driver_id").isNotNull())
    return (t.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg("total_amount").alias("avg_amount"),
                 F.sum("tip").alias("tips"),
                 F.count(F.when(F.col("pickup_time") == NIGHT, 1)).alias("night_trips"),
                 F.min("trip_date").alias("first_date"),
                 F.max("trip_date").alias("last_date"),
                 F.countDistinct("trip_date").alias("active_days")))


DRIVER_EARNINGS_SUMMARY_SQL = """
SELECT driver_id, count(*) AS n_trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_amount,
       sum(tip) AS tips, count(*) FILTER (WHERE pickup_time = 'Night') AS night_trips,
       min(trip_date) AS first_date, max(trip_date) AS last_date,
       count(DISTINCT trip_date) AS active_days
FROM cab_trips WHERE driver_id IS NOT NULL GROUP BY driver_id
"""


def day_of_week_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean amount per weekday (1 = Sunday) and raw time-of-day value."""
    t = tables.trips(spark, folder).where(F.col("trip_date").isNotNull())
    return (t.groupBy(cal.day_of_week("trip_date").alias("day_of_week"), "pickup_time")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("total_amount").alias("avg_amount")))


DAY_OF_WEEK_EARNINGS_SQL = """
SELECT CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_of_week, pickup_time,
       count(*) AS n_trips, avg(total_amount) AS avg_amount
FROM cab_trips WHERE trip_date IS NOT NULL GROUP BY 1, 2
"""


def _month_start(date_col: str = "trip_date"):
    return F.trunc(F.col(date_col), "month")


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips, revenue and mean fare, with the change from the previous calendar month.

    The previous month is found by an equi-join on the month start, not by
    position, so a missing month gives a null change.
    """
    t = tables.trips(spark, folder).where(F.col("trip_date").isNotNull())
    monthly = (t.groupBy(_month_start().alias("m"))
               .agg(F.count(F.lit(1)).alias("n_trips"),
                    F.sum("total_amount").alias("revenue"),
                    F.avg("total_amount").alias("avg_amount")))
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev_revenue"))
    return (monthly.join(prev, "m", "left")
            .select(cal.year_month("m").alias("month"), "n_trips", "revenue", "avg_amount",
                    (F.col("revenue") - F.col("prev_revenue")).alias("revenue_change")))


MONTHLY_REVENUE_TREND_SQL = """
WITH m AS (
  SELECT date_trunc('month', trip_date) AS m, count(*) AS n_trips,
         sum(total_amount) AS revenue, avg(total_amount) AS avg_amount
  FROM cab_trips WHERE trip_date IS NOT NULL GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, a.n_trips, a.revenue, a.avg_amount,
       a.revenue - b.revenue AS revenue_change
FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 1 MONTH
"""


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips, revenue, distinct active drivers and share of 'Night' trips."""
    t = tables.trips(spark, folder).where(F.col("trip_date").isNotNull())
    return (t.groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.countDistinct("driver_id").alias("active_drivers"),
                 (F.count(F.when(F.col("pickup_time") == NIGHT, 1)) / F.count(F.lit(1)))
                 .alias("night_share")))


DAILY_KPIS_SQL = """
SELECT trip_date, count(*) AS n_trips, sum(total_amount) AS revenue,
       count(DISTINCT driver_id) AS active_drivers,
       count(*) FILTER (WHERE pickup_time = 'Night') / count(*) AS night_share
FROM cab_trips WHERE trip_date IS NOT NULL GROUP BY trip_date
"""


def driver_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new and retained drivers per month and the share of last month's drivers retained.

    Works on the distinct (driver, month) activity table, which has at most
    one row per driver and month, so the hot fleet account is no hotter than
    any other driver after the first (partially aggregated) shuffle.
    """
    t = (tables.trips(spark, folder)
         .where(F.col("driver_id").isNotNull() & F.col("trip_date").isNotNull()))
    active = t.select("driver_id", _month_start().alias("m")).distinct()
    first = active.groupBy("driver_id").agg(F.min("m").alias("m"))
    prior = active.select("driver_id", F.add_months("m", 1).alias("m"))
    retained = active.join(prior, ["driver_id", "m"], "left_semi")
    per_month = active.groupBy("m").agg(F.count(F.lit(1)).alias("active_drivers"))
    new = first.groupBy("m").agg(F.count(F.lit(1)).alias("new_drivers"))
    kept = retained.groupBy("m").agg(F.count(F.lit(1)).alias("retained"))
    prev = per_month.select(F.add_months("m", 1).alias("m"),
                            F.col("active_drivers").alias("prev_active"))
    return (per_month.join(new, "m", "left").join(kept, "m", "left").join(prev, "m", "left")
            .select(cal.year_month("m").alias("month"), "active_drivers",
                    F.coalesce("new_drivers", F.lit(0)).cast("long").alias("new_drivers"),
                    F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
                    (F.coalesce("retained", F.lit(0)) / F.col("prev_active")).alias("retention_rate")))


DRIVER_MONTHLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT driver_id, date_trunc('month', trip_date) AS m FROM cab_trips
           WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL),
f AS (SELECT driver_id, min(m) AS m FROM a GROUP BY driver_id),
pm AS (SELECT m, count(*) AS active_drivers FROM a GROUP BY m),
nw AS (SELECT m, count(*) AS new_drivers FROM f GROUP BY m),
rt AS (SELECT a.m, count(*) AS retained FROM a JOIN a b
         ON a.driver_id = b.driver_id AND b.m = a.m - INTERVAL 1 MONTH GROUP BY a.m)
SELECT strftime(pm.m, '%Y-%m') AS month, pm.active_drivers,
       coalesce(nw.new_drivers, 0) AS new_drivers, coalesce(rt.retained, 0) AS retained,
       coalesce(rt.retained, 0) / p.active_drivers AS retention_rate
FROM pm LEFT JOIN nw ON nw.m = pm.m LEFT JOIN rt ON rt.m = pm.m
LEFT JOIN pm p ON p.m = pm.m - INTERVAL 1 MONTH
"""


def passenger_count_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean amount and mean tip for each passenger count (null and 0 kept)."""
    return (tables.trips(spark, folder).groupBy("n_passengers")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("total_amount").alias("avg_amount"),
                 F.avg("tip").alias("avg_tip")))


PASSENGER_COUNT_FARES_SQL = """
SELECT n_passengers, count(*) AS n_trips, avg(total_amount) AS avg_amount, avg(tip) AS avg_tip
FROM cab_trips GROUP BY n_passengers
"""


def duration_band(c="duration_min"):
    """Trip-length band: '0-9', '10-19', '20-29', '30-59', '60+'; null for null or negative."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.when(d < 0, F.lit(None).cast("string"))
            .when(d < 10, "0-9").when(d < 20, "10-19").when(d < 30, "20-29")
            .when(d < 60, "30-59").when(d >= 60, "60+"))


def duration_band_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean amount per trip-length band, the null band included."""
    t = tables.trips(spark, folder).select(duration_band().alias("band"), "total_amount")
    return t.groupBy("band").agg(F.count(F.lit(1)).alias("n_trips"),
                                 F.avg("total_amount").alias("avg_amount"))


DURATION_BAND_FARES_SQL = """
SELECT CASE WHEN duration_min < 0 THEN NULL WHEN duration_min < 10 THEN '0-9'
            WHEN duration_min < 20 THEN '10-19' WHEN duration_min < 30 THEN '20-29'
            WHEN duration_min < 60 THEN '30-59' WHEN duration_min >= 60 THEN '60+' END AS band,
       count(*) AS n_trips, avg(total_amount) AS avg_amount
FROM cab_trips GROUP BY 1
"""


def segment_revenue(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue (sum of non-null total_amount) per raw value of ``keys``."""
    return trips.groupBy(*keys).agg(F.sum("total_amount").alias("revenue"))


def top_zone_per_segment_of(trips: DataFrame) -> DataFrame:
    """For each exact (M/F, Day/Night) segment, the pickup zone with the most revenue.

    One aggregation over (gender, pickup_time, zone), then a window partitioned
    by segment over those few aggregated rows replaces four separate
    filter-aggregate-sort queries.
    """
    seg = trips.where(F.col("gender").isin("M", "F") & F.col("pickup_time").isin("Day", "Night"))
    by_zone = segment_revenue(seg, ["gender", "pickup_time", "pickup_zone"])
    w = Window.partitionBy("gender", "pickup_time").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last())
    return (by_zone.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("gender", "pickup_time", "pickup_zone", "revenue"))


def top_zone_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """For each exact (M/F, Day/Night) segment, the pickup zone that brought in the most revenue."""
    return top_zone_per_segment_of(tables.trips(spark, folder))


TOP_ZONE_PER_SEGMENT_SQL = """
SELECT gender, pickup_time, pickup_zone, revenue FROM (
  SELECT gender, pickup_time, pickup_zone, sum(total_amount) AS revenue,
         row_number() OVER (PARTITION BY gender, pickup_time
                            ORDER BY sum(total_amount) DESC NULLS LAST, pickup_zone ASC NULLS LAST) AS rn
  FROM cab_trips WHERE gender IN ('M', 'F') AND pickup_time IN ('Day', 'Night')
  GROUP BY gender, pickup_time, pickup_zone)
WHERE rn = 1
"""


def zone_revenue_ranking_of(trips: DataFrame) -> DataFrame:
    """Revenue per raw pickup zone (null zone included), numbered highest first.

    The numbering window runs over one row per distinct zone value, after the
    partial aggregation; no trip row reaches it.
    """
    by_zone = segment_revenue(trips, ["pickup_zone"])
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last())
    return by_zone.withColumn("rank_no", F.row_number().over(w))


def zone_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones ranked by the total amount drivers received there, highest first."""
    return zone_revenue_ranking_of(tables.trips(spark, folder))


ZONE_REVENUE_RANKING_SQL = """
SELECT pickup_zone, sum(total_amount) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST,
                               pickup_zone ASC NULLS LAST) AS INTEGER) AS rank_no
FROM cab_trips GROUP BY pickup_zone
"""
