"""Data-quality reports over the raw trip history and the driver register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import calendar as cal
from fareflow.functions.cleaning import norm_gender, norm_licence
from fareflow.sources import tables

# Validity rules in report order.
RULES = [
    "missing_driver", "bad_gender", "bad_pickup_zone", "bad_dropoff_zone", "bad_passengers",
    "missing_date", "bad_pickup_time", "bad_duration", "missing_tip", "bad_amount", "repeated_trip",
]

MAX_DURATION_MIN = 600


def _zone_rule_counts(trips: DataFrame, zone_ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null or not a listed zone, counted via per-value counts."""
    per_value = trips.groupBy(F.col(column).alias("zone_id")).agg(F.count(F.lit(1)).alias("n"))
    known = zone_ids.select("zone_id", F.lit(True).alias("_known"))
    return (per_value.join(known, "zone_id", "left")
            .where(F.col("_known").isNull())
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")))


def trip_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many trip rows break each validity rule (a row counts under every rule it breaks).

    Row-local rules are one aggregate pass; zone rules aggregate per zone
    value before meeting the zone list; repeated trips aggregate per trip_id.
    """
    t = tables.trips(spark, folder)
    z = tables.zones(spark, folder).select("zone_id")
    c = F.col
    row_rules = {
        "missing_driver": c("driver_id").isNull(),
        "bad_gender": ~F.coalesce(c("gender").isin("M", "F"), F.lit(False)),
        "bad_passengers": c("n_passengers").isNull() | (c("n_passengers") < 1),
        "missing_date": c("trip_date").isNull(),
        "bad_pickup_time": ~F.coalesce(c("pickup_time").isin("Day", "Night"), F.lit(False)),
        "bad_duration": (c("duration_min").isNull() | (c("duration_min") <= 0)
                         | (c("duration_min") > MAX_DURATION_MIN)),
        "missing_tip": c("tip").isNull(),
        "bad_amount": c("total_amount").isNull() | (c("total_amount") <= 0),
    }
    row_counts = t.agg(F.count(F.lit(1)).alias("n"),
                       *[F.count(F.when(cond, 1)).alias(name) for name, cond in row_rules.items()])
    pickup = _zone_rule_counts(t, z, "pickup_zone").select(F.col("n_rows").alias("bad_pickup_zone"))
    dropoff = _zone_rule_counts(t, z, "dropoff_zone").select(F.col("n_rows").alias("bad_dropoff_zone"))
    repeated = (t.groupBy("trip_id").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
                .agg(F.coalesce(F.sum("k"), F.lit(0)).alias("repeated_trip")))
    wide = row_counts.crossJoin(pickup).crossJoin(dropoff).crossJoin(repeated)
    pairs = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in RULES)
    long = wide.selectExpr("n", f"stack({len(RULES)}, {pairs}) AS (rule, n_rows)")
    return long.select("rule", "n_rows",
                       F.when(F.col("n") > 0, F.col("n_rows") / F.col("n")).alias("share"))


TRIP_VALIDATION_SUMMARY_SQL = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS k FROM cab_trips),
c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE driver_id IS NULL) AS missing_driver,
  count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) AS bad_gender,
  count(*) FILTER (WHERE pickup_zone IS NULL OR pickup_zone NOT IN (SELECT zone_id FROM cab_zones)) AS bad_pickup_zone,
  count(*) FILTER (WHERE dropoff_zone IS NULL OR dropoff_zone NOT IN (SELECT zone_id FROM cab_zones)) AS bad_dropoff_zone,
  count(*) FILTER (WHERE n_passengers IS NULL OR n_passengers < 1) AS bad_passengers,
  count(*) FILTER (WHERE trip_date IS NULL) AS missing_date,
  count(*) FILTER (WHERE pickup_time IS NULL OR pickup_time NOT IN ('Day', 'Night')) AS bad_pickup_time,
  count(*) FILTER (WHERE duration_min IS NULL OR duration_min <= 0 OR duration_min > 600) AS bad_duration,
  count(*) FILTER (WHERE tip IS NULL) AS missing_tip,
  count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS bad_amount,
  count(*) FILTER (WHERE k > 1) AS repeated_trip
  FROM t)
SELECT rule, n_rows, CASE WHEN n > 0 THEN n_rows / n END AS share FROM (
  UNPIVOT c ON missing_driver, bad_gender, bad_pickup_zone, bad_dropoff_zone, bad_passengers,
     missing_date, bad_pickup_time, bad_duration, missing_tip, bad_amount, repeated_trip
  INTO NAME rule VALUE n_rows)
"""


def trip_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers whose trips record a (normalised) gender other than the register's.

    Trips are first counted per (driver, normalised gender), so the join with
    the register sees a handful of rows per driver, however many trips.
    """
    t = (tables.trips(spark, folder)
         .select("driver_id", norm_gender("gender").alias("g"))
         .where(F.col("driver_id").isNotNull() & F.col("g").isNotNull())
         .groupBy("driver_id", "g").agg(F.count(F.lit(1)).alias("n")))
    reg = (tables.drivers(spark, folder)
           .select("driver_id", norm_gender("gender").alias("register_gender"))
           .where(F.col("register_gender").isNotNull()))
    j = t.join(reg, "driver_id")
    out = j.groupBy("driver_id", "register_gender").agg(
        F.sum("n").alias("n_trips"),
        F.coalesce(F.sum(F.when(F.col("g") != F.col("register_gender"), F.col("n"))), F.lit(0))
        .alias("n_conflicts"))
    return out.where(F.col("n_conflicts") > 0)


TRIP_GENDER_CONFLICTS_SQL = """
WITH t AS (SELECT driver_id, upper(trim(gender)) AS g FROM cab_trips
           WHERE driver_id IS NOT NULL AND upper(trim(gender)) IN ('M', 'F')),
r AS (SELECT driver_id, upper(trim(gender)) AS register_gender FROM cab_drivers
      WHERE upper(trim(gender)) IN ('M', 'F'))
SELECT driver_id, register_gender, count(*) AS n_trips,
       count(*) FILTER (WHERE g <> register_gender) AS n_conflicts
FROM t JOIN r USING (driver_id) GROUP BY 1, 2 HAVING count(*) FILTER (WHERE g <> register_gender) > 0
"""

LATE_AFTER_DAYS = 3


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip month: rows, rows arriving 3+ days after the trip date, and the longest lag."""
    t = tables.trips(spark, folder).where(F.col("trip_date").isNotNull())
    late = ~cal.arrived_within("trip_date", "recorded_at", LATE_AFTER_DAYS)
    g = t.groupBy(cal.year_month("trip_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"),
        F.max(cal.lag_days("trip_date", "recorded_at")).alias("max_lag_days"))
    return g.select("month", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                    "max_lag_days")


LATE_ARRIVAL_REPORT_SQL = """
SELECT strftime(trip_date, '%Y-%m') AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(recorded_at) >= epoch(trip_date::TIMESTAMP) + 3 * 86400) AS n_late,
       count(*) FILTER (WHERE epoch(recorded_at) >= epoch(trip_date::TIMESTAMP) + 3 * 86400) / count(*) AS late_share,
       CAST(max(floor((epoch(recorded_at) - epoch(trip_date::TIMESTAMP)) / 86400)) AS INTEGER) AS max_lag_days
FROM cab_trips WHERE trip_date IS NOT NULL GROUP BY 1
"""


def driver_licence_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised licence numbers held by two or more drivers, with the drivers listed."""
    d = (tables.drivers(spark, folder).where(F.col("licence_no").isNotNull())
         .select(norm_licence("licence_no").alias("licence_no"), "driver_id"))
    g = d.groupBy("licence_no").agg(F.array_sort(F.collect_set("driver_id")).alias("driver_ids"))
    return (g.select("licence_no", F.size("driver_ids").cast("long").alias("n_drivers"), "driver_ids")
            .where(F.col("n_drivers") >= 2))


DRIVER_LICENCE_CONFLICTS_SQL = """
SELECT upper(trim(licence_no)) AS licence_no, count(DISTINCT driver_id) AS n_drivers,
       list_sort(list(DISTINCT driver_id)) AS driver_ids
FROM cab_drivers WHERE licence_no IS NOT NULL GROUP BY 1 HAVING count(DISTINCT driver_id) >= 2
"""
