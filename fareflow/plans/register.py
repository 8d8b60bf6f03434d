"""Driver register cleaning and trip enrichment with register and zone details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import norm_gender, norm_licence, norm_status, tidy_name
from fareflow.operators.joins import bounded_broadcast
from fareflow.operators.months import replace_months
from fareflow.sources import tables


def clean_register(drivers: DataFrame) -> DataFrame:
    """Tidy names, normalise gender, licence and status; idempotent."""
    return drivers.select(
        "driver_id", tidy_name("full_name").alias("full_name"), norm_gender("gender").alias("gender"),
        norm_licence("licence_no").alias("licence_no"), "joined_on", "home_zone",
        norm_status("status").alias("status"))


def driver_register_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned driver register, one row per driver."""
    return clean_register(tables.drivers(spark, folder))


DRIVER_REGISTER_CLEAN_SQL = """
SELECT driver_id, regexp_replace(trim(full_name), ' {2,}', ' ', 'g') AS full_name,
       CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
       upper(trim(licence_no)) AS licence_no, joined_on, home_zone,
       CASE WHEN lower(trim(status)) IN ('active', 'suspended', 'left') THEN lower(trim(status)) END AS status
FROM cab_drivers
"""


def write_clean_register(spark: SparkSession, folder: str, out_path: str) -> None:
    """Overwrite the clean register table at ``out_path``."""
    driver_register_clean(spark, folder).write.mode("overwrite").parquet(out_path)


def enrich_trips(trips: DataFrame, drivers: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row with its driver's register name, status and home zone and its pickup zone's
    name and district; rows are never dropped or multiplied (both dimensions are unique by key).

    Each dimension is broadcast only after its size is checked; a register too
    large to broadcast falls back to a shuffle join, where adaptive execution
    splits the hot fleet account's partition.
    """
    d = drivers.select("driver_id", F.col("full_name").alias("driver_name"),
                       F.col("status").alias("driver_status"), "home_zone")
    z = zones.select(F.col("zone_id").alias("pickup_zone"), "zone_name", "district")
    return (trips.join(bounded_broadcast(d), "driver_id", "left")
            .join(bounded_broadcast(z), "pickup_zone", "left")
            .select(*tables.TRIP_COLUMNS, "driver_name", "driver_status", "home_zone",
                    "zone_name", "district"))


def trip_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table enriched with register and zone details."""
    return enrich_trips(tables.trips(spark, folder), tables.drivers(spark, folder),
                        tables.zones(spark, folder))


TRIP_ENRICHED_SQL = """
SELECT t.*, d.full_name AS driver_name, d.status AS driver_status, d.home_zone,
       z.zone_name, z.district
FROM cab_trips t LEFT JOIN cab_drivers d ON d.driver_id = t.driver_id
LEFT JOIN cab_zones z ON z.zone_id = t.pickup_zone
"""


def write_trip_enriched(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the enriched trips partitioned by trip month ('yyyy-MM'; null dates in their own folder)."""
    replace_months(trip_enriched(spark, folder), out_path)
