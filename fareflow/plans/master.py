"""The trusted trip table: trip history, landed CSV files and corrections merged into one row per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import norm_gender, norm_pickup_time
from fareflow.operators.latest import apply_fixes, latest_per_key
from fareflow.operators.months import replace_months
from fareflow.plans import landing
from fareflow.sources import tables


def all_deliveries(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Every trip record received, with its source and time of arrival.

    Landed lines are first reduced to one valid row per trip.
    """
    trip = ["trip_id", *tables.TRIP_VALUE_COLUMNS]
    old = history.select(*trip, F.lit("history").alias("source"), F.col("recorded_at").alias("arrived_at"))
    new = landing.ingest_lines(lines).select(*trip, F.lit("file").alias("source"), F.col("landed_at").alias("arrived_at"))
    return old.unionByName(new)


def merge_feeds(history: DataFrame, lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per trip that was delivered and not cancelled.

    The latest arrival counts; a file row wins a tie, then the row that is last
    by its other columns. Gender and time of day are normalised, then every
    correction is applied, whatever its age. The deliveries are reduced by one
    aggregation on trip_id, and the corrections join on the same key.
    """
    ranked = all_deliveries(history, lines).withColumn("_from_file", F.col("source") == "file")
    latest = latest_per_key(ranked, "trip_id", ["arrived_at", "_from_file", *tables.TRIP_VALUE_COLUMNS]).drop("_from_file")
    clean = latest.withColumns({"gender": norm_gender("gender"), "pickup_time": norm_pickup_time("pickup_time")})
    return apply_fixes(clean, fixes, with_counts=False)


def unknown_fixes(history: DataFrame, lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Corrections that name a trip which neither the history nor a valid landed line delivered."""
    known = history.select("trip_id").union(landing.valid_lines(lines).select("trip_id"))
    return fixes.join(known, "trip_id", "left_anti").select(*fixes.columns)


def write_master(history: DataFrame, lines: DataFrame, fixes: DataFrame, out: str) -> None:
    """Write ``trips`` (by trip month), ``quarantine`` and ``unknown_fixes`` under the folder ``out``.

    All three depend on the input alone, so a rerun leaves the same tables.
    """
    replace_months(merge_feeds(history, lines, fixes), f"{out}/trips")
    landing.quarantine_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    unknown_fixes(history, lines, fixes).write.mode("overwrite").parquet(f"{out}/unknown_fixes")


def trip_master_build(spark: SparkSession, folder: str) -> DataFrame:
    """The one trusted trip table from everything received."""
    return merge_feeds(tables.trips(spark, folder), tables.trip_files(spark, folder), tables.trip_fixes(spark, folder))


TRIP_MASTER_BUILD_SQL = """
WITH landed AS (""" + landing.TRIP_CSV_INGEST_SQL + """),
deliveries AS (
  SELECT trip_id, driver_id, gender, pickup_zone, dropoff_zone, n_passengers, trip_date, pickup_time, duration_min,
         tip, total_amount, 'history' AS source, recorded_at AS arrived_at FROM cab_trips
  UNION ALL
  SELECT trip_id, driver_id, gender, pickup_zone, dropoff_zone, n_passengers, trip_date, pickup_time, duration_min,
         tip, total_amount, 'file', landed_at FROM landed),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, source, driver_id DESC NULLS LAST,
      gender DESC NULLS LAST, pickup_zone DESC NULLS LAST, dropoff_zone DESC NULLS LAST, n_passengers DESC NULLS LAST,
      trip_date DESC NULLS LAST, pickup_time DESC NULLS LAST, duration_min DESC NULLS LAST, tip DESC NULLS LAST,
      total_amount DESC NULLS LAST) AS turn FROM deliveries),
fixed AS (
  SELECT trip_id, bool_or(action = 'cancel') AS cancelled,
         arg_max(tip, (fixed_at, fix_id)) FILTER (WHERE tip IS NOT NULL) AS tip,
         arg_max(total_amount, (fixed_at, fix_id)) FILTER (WHERE total_amount IS NOT NULL) AS total_amount,
         arg_max(pickup_zone, (fixed_at, fix_id)) FILTER (WHERE pickup_zone IS NOT NULL) AS pickup_zone,
         arg_max(dropoff_zone, (fixed_at, fix_id)) FILTER (WHERE dropoff_zone IS NOT NULL) AS dropoff_zone
  FROM trip_fixes GROUP BY trip_id)
SELECT t.trip_id, t.driver_id, CASE WHEN upper(trim(t.gender)) IN ('M', 'F') THEN upper(trim(t.gender)) END AS gender,
       coalesce(f.pickup_zone, t.pickup_zone) AS pickup_zone, coalesce(f.dropoff_zone, t.dropoff_zone) AS dropoff_zone,
       t.n_passengers, t.trip_date,
       CASE lower(trim(t.pickup_time)) WHEN 'day' THEN 'Day' WHEN 'night' THEN 'Night' END AS pickup_time,
       t.duration_min, coalesce(f.tip, t.tip) AS tip, coalesce(f.total_amount, t.total_amount) AS total_amount,
       t.source, t.arrived_at
FROM latest t LEFT JOIN fixed f USING (trip_id) WHERE t.turn = 1 AND NOT coalesce(f.cancelled, false)
"""
