"""Forecast how many trips start in each zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import day_of_week
from fareflow.session import scratch_path
from fareflow.sources import tables

MIN_DAYS = 14
DAYS_AHEAD = 28


def daily_starts(trips: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Distinct trips per listed pickup zone and day, for days with trips: zone_id, day, n."""
    started = trips.where("trip_date IS NOT NULL").select("trip_id", F.col("trip_date").alias("day"), F.col("pickup_zone").alias("zone_id"))
    return (started.join(zone_ids, "zone_id", "left_semi").distinct().groupBy("zone_id", "day").agg(F.count("*").alias("n")))


def trend_and_weekday(first, n_days: int) -> np.ndarray:
    """Inverse cross products of the calendar's eight columns: the centred day number and one per weekday."""
    day = np.arange(n_days)
    weekday = (first.isoweekday() % 7 + day) % 7
    columns = np.column_stack([day - (n_days - 1) / 2, np.eye(7)[weekday]])
    return np.linalg.inv(columns.T @ columns)


def forecast(daily: DataFrame, zone_ids: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Continue each zone's daily count by a straight trend and a weekday pattern.

    Args:
        daily: zone_id, day and n; days that are missing count 0.

    Returns:
        zone_id, forecast_date, expected_trips (0 or more) and typical_error, the
        root of the mean squared residual. Both are null if the history is shorter
        than 14 days. Without any history there are no rows.

    All zones share one calendar, so they share the inverse matrix of the least
    squares fit, which is 8 by 8. A zone only adds its own eight sums.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    ahead = zone_ids.withColumn("forecast_date", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))))
    none = F.lit(None).cast("double")
    if first is None or (last - first).days + 1 < MIN_DAYS:
        dated = ahead.withColumn("forecast_date", F.date_add(F.lit(last).cast("date"), F.col("forecast_date")))
        return dated.where(F.lit(first is not None)).select("zone_id", "forecast_date", none.alias("expected_trips"), none.alias("typical_error"))
    n_days = (last - first).days + 1
    inverse = trend_and_weekday(first, n_days)

    def number(day: Column) -> Column:
        return F.datediff(day, F.lit(first)) - F.lit((n_days - 1) / 2)

    sums = daily.groupBy("zone_id").agg(F.sum(number(F.col("day")) * F.col("n")).alias("s0"), *[
        F.sum(F.when(day_of_week("day") == d, F.col("n")).otherwise(0)).cast("double").alias(f"s{d}") for d in range(1, 8)])
    weights = [sum(float(w) * F.coalesce(f"s{i}", F.lit(0.0)) for i, w in enumerate(row)) for row in inverse]
    fits = zone_ids.join(sums, "zone_id", "left").select("zone_id", weights[0].alias("slope"), F.array(*weights[1:]).alias("levels"))

    def fitted(day: Column) -> Column:
        return F.col("slope") * number(day) + F.element_at("levels", day_of_week(day))

    days = fits.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    residual = F.coalesce("n", F.lit(0)) - fitted(F.col("day"))
    errors = days.join(daily, ["zone_id", "day"], "left").groupBy("zone_id").agg(F.sqrt(F.avg(residual * residual)).alias("typical_error"))
    dated = ahead.withColumn("forecast_date", F.date_add(F.lit(last), F.col("forecast_date")))
    return dated.join(fits, "zone_id").join(errors, "zone_id").select(
        "zone_id", "forecast_date", F.greatest(fitted(F.col("forecast_date")), F.lit(0.0)).alias("expected_trips"), "typical_error")


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Trips expected in each listed zone on each of the 28 days after the history."""
    zone_ids = tables.zones(spark, folder).select("zone_id")
    daily = daily_starts(tables.trips(spark, folder), zone_ids)
    path = scratch_path(spark, "daily-starts")
    daily.write.parquet(path)
    return forecast(spark.read.schema(daily.schema).parquet(path), zone_ids)
