"""Running aggregates over the trip feed, a folder of Parquet files landing in record-time order.

The driver averages live in Spark's streaming state: each micro-batch upserts
the groups it changed. The daily zone revenue closes: a day is published once,
when the feed's clock has passed the day plus the allowance for late records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.calendar import SECONDS_PER_DAY, arrived_within, date_start_seconds
from fareflow.streaming.upsert import MAX_FILE_AGE, read_upserted, upsert_writer

TRIP_SCHEMA = ("trip_id bigint, driver_id bigint, gender string, pickup_zone int, dropoff_zone int, "
               "n_passengers int, trip_date date, pickup_time string, duration_min int, tip double, "
               "total_amount double, recorded_at timestamp")
ALLOWANCE_DAYS = 3


def trip_feed(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIP_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path)


def _start(df: DataFrame, out_root: str, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    w = (df.writeStream.outputMode("update").foreachBatch(upsert_writer(out_root))
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def driver_night_totals(feed: DataFrame) -> DataFrame:
    """Running per-driver counts and sums over exact-'Night' trips (null driver is a group)."""
    return (feed.where(F.col("pickup_time") == "Night").groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("_sum"),
                 F.count("total_amount").alias("_n_amounts")))


def start_driver_night_avg(spark: SparkSession, feed_path: str, out_root: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each driver's night-trip count and mean amount up to date as records arrive."""
    return _start(driver_night_totals(trip_feed(spark, feed_path, files_per_batch)),
                  out_root, checkpoint, available_now, "driver_night_avg")


def read_driver_night_avg(spark: SparkSession, out_root: str) -> DataFrame:
    t = read_upserted(spark, out_root, ["driver_id"],
                      "driver_id bigint, n_trips bigint, _sum double, _n_amounts bigint")
    return t.select("driver_id", "n_trips", (F.col("_sum") / F.col("_n_amounts")).alias("avg_amount"))


def zone_day_totals(feed: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Per (trip_date, pickup_zone) counts and revenue over rows that arrived in time.

    A row counts if it was recorded before 00:00 UTC of its trip date plus the
    allowance. That rule depends only on the row, so batch boundaries cannot
    change the result.
    """
    counted = feed.where(F.col("trip_date").isNotNull() & F.col("pickup_zone").isNotNull()
                         & arrived_within("trip_date", "recorded_at", allowance_days))
    return (counted.groupBy("trip_date", "pickup_zone")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue")))


ZONE_DAYS = "trip_date date, pickup_zone int, n_trips bigint, revenue double"


def _add_up(zone_days: DataFrame) -> DataFrame:
    return (zone_days.groupBy("trip_date", "pickup_zone")
            .agg(F.sum("n_trips").alias("n_trips"), F.sum("revenue").alias("revenue")))


def _batch_folder(out_root: str, batch_id: int) -> str:
    return os.path.join(out_root, f"batch_id={batch_id}")


def _close_days(out_root: str, allowance_days: int):
    """A foreachBatch function that adds a batch to the open days and closes those whose allowance has passed.

    It reads only the days that the batch before left open, and writes one
    folder with its closed and its open days. A replayed batch starts from the
    same open days and replaces its own folder, so nothing counts twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        days = zone_day_totals(batch, allowance_days)
        if batch_id > 0:
            before = batch.sparkSession.read.schema(ZONE_DAYS + ", closed boolean").parquet(_batch_folder(out_root, batch_id - 1))
            days = _add_up(days.unionByName(before.where("NOT closed").drop("closed")))
        clock = batch.agg(F.max(F.unix_seconds("recorded_at"))).first()[0]
        closes = date_start_seconds("trip_date") + allowance_days * SECONDS_PER_DAY
        (days.withColumn("closed", F.coalesce(closes <= F.lit(clock).cast("long"), F.lit(False)))
         .write.mode("overwrite").partitionBy("closed").parquet(_batch_folder(out_root, batch_id)))
    return run


def start_zone_daily_revenue(spark: SparkSession, feed_path: str, out_root: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True,
                             allowance_days: int = ALLOWANCE_DAYS) -> StreamingQuery:
    """Publish each day's revenue per pickup zone once its allowance for late records has passed."""
    w = (trip_feed(spark, feed_path, files_per_batch).writeStream.foreachBatch(_close_days(out_root, allowance_days))
         .option("checkpointLocation", checkpoint).queryName("zone_daily_revenue"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _zone_days(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(ZONE_DAYS + ", batch_id bigint, closed boolean").parquet(out_root)


def read_closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """The published days, with the batch that closed each."""
    return _zone_days(spark, out_root).where("closed")


def read_zone_daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """All days so far: the published ones, and the running figures of days that are still open.

    Should the feed break its order and bring a record that still counts after
    its day was closed, the day is published again with that record alone; the
    sum here holds both.
    """
    days = _zone_days(spark, out_root)
    last = days.agg(F.max("batch_id")).first()[0]
    return _add_up(days.where(F.col("closed") | (F.col("batch_id") == F.lit(last))).drop("batch_id", "closed"))
