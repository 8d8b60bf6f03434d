"""Readers for the fleet's Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy: Catalyst
prunes the columns a job touches and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIPS = "cab_trips"
DRIVERS = "cab_drivers"
ZONES = "cab_zones"
TRIP_FILES = "trip_files"
TRIP_FIXES = "trip_fixes"

# Trip table columns in table order.
TRIP_COLUMNS = [
    "trip_id", "driver_id", "gender", "pickup_zone", "dropoff_zone", "n_passengers",
    "trip_date", "pickup_time", "duration_min", "tip", "total_amount", "recorded_at",
]

# Trip table columns after the identity columns, in table order; used to break
# ties between deliveries of one trip deterministically.
TRIP_VALUE_COLUMNS = [
    "driver_id", "gender", "pickup_zone", "dropoff_zone", "n_passengers",
    "trip_date", "pickup_time", "duration_min", "tip", "total_amount",
]

# Columns of the landed-line table: one row per line of each landed CSV file.
LINE_COLUMNS = ["file_name", "landed_at", "line_no", "line"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the fleet data set."""
    return spark.read.parquet(table_path(folder, name))


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPS)


def drivers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DRIVERS)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONES)


def trip_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_FILES)


def trip_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_FIXES)
