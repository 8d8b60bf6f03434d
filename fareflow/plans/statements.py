"""What each driver is owed per month, later changes of settled trips included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.calendar import utc_year_month
from fareflow.operators.months import stored_months
from fareflow.plans.history import DELIVERY_ORDER
from fareflow.sources import tables

# A task sorts about this many deliveries and corrections, however large the tables are.
ROWS_PER_TASK = 200_000


def trip_months(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per trip and month in which something about it arrived.

    It holds the month's latest delivery, latest corrected amount and whether
    the trip was cancelled. All rows of a trip lie in one partition, which later
    steps per trip use without another shuffle. Nothing is sorted before that
    shuffle, because an input split may hold many more rows than a task can sort in memory.
    """
    n_tasks = max(trips.sparkSession.sparkContext.defaultParallelism, 1 + (trips.count() + fixes.count()) // ROWS_PER_TASK)
    nothing = F.lit(None)
    delivery = F.struct(*DELIVERY_ORDER)
    amount = F.struct("fixed_at", "fix_id", "total_amount")
    received = trips.select("trip_id", utc_year_month("recorded_at").alias("month"), delivery.alias("delivery"),
                            nothing.alias("amount"), F.lit(False).alias("cancelled"))
    fixed = fixes.select("trip_id", utc_year_month("fixed_at").alias("month"), nothing.alias("delivery"),
                         F.when(F.col("total_amount").isNotNull(), amount).alias("amount"),
                         (F.col("action") == "cancel").alias("cancelled"))
    return (received.unionByName(fixed).repartition(n_tasks, "trip_id").groupBy("trip_id", "month")
            .agg(*[F.max(c).alias(c) for c in ("delivery", "amount", "cancelled")]))


def monthly_statements(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per driver and month with new trips or with changes of older ones.

    A month closes with the trips recorded and the fixes made before it ends. A
    trip then owes its driver its amount, or nothing once it is cancelled; null
    and NaN are 0. A trip that is new in the month adds its amount. An older trip
    adds the difference from the month before; if a later delivery names another
    driver, the first one gives the amount back. So nothing that arrives later
    changes an earlier month, and all months of a driver sum to what the
    corrected trip table owes them. Trips without a driver owe nobody.
    """
    by_month = Window.partitionBy("trip_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = trip_months(trips, fixes).select("trip_id", "month", *[F.max(c).over(so_far).alias(c) for c in ("delivery", "amount", "cancelled")])
    stands = ~F.coalesce("cancelled", F.lit(False))
    recorded = F.nanvl(F.coalesce("amount.total_amount", "delivery.total_amount"), F.lit(0.0))
    owed = (state.where("delivery IS NOT NULL")
            .select("trip_id", "month", stands.alias("stands"), F.col("delivery.driver_id").alias("driver_id"),
                    F.when(stands, F.coalesce(recorded, F.lit(0.0))).otherwise(0.0).alias("owes"))
            .withColumns({"new": F.row_number().over(by_month) == 1, "old_driver": F.lag("driver_id").over(by_month),
                          "old_owes": F.lag("owes").over(by_month)}))

    def entry(driver: str, n_new: Column, new: Column, change: Column) -> Column:
        return F.struct(F.col(driver).alias("driver_id"), n_new.cast("long").alias("n_new"), new.alias("new_amount"),
                        (change != 0).cast("long").alias("n_changed"), change.alias("adjustment"))

    zero, none = F.lit(0), F.lit(0.0)
    same = F.col("driver_id").eqNullSafe(F.col("old_driver"))
    entries = (F.when(F.col("new"), F.array(entry("driver_id", F.col("stands"), F.col("owes"), none)))
               .when(same, F.array(entry("driver_id", zero, none, F.col("owes") - F.col("old_owes"))))
               .otherwise(F.array(entry("driver_id", zero, none, F.col("owes")), entry("old_driver", zero, none, -F.col("old_owes")))))
    sums = {c: F.sum(c).alias(c) for c in ("n_new", "new_amount", "n_changed", "adjustment")}
    return (owed.select("month", F.inline(entries)).where("driver_id IS NOT NULL AND (n_new > 0 OR n_changed > 0)")
            .groupBy("driver_id", "month").agg(*sums.values())
            .withColumn("payable", F.col("new_amount") + F.col("adjustment")))


def write_statements(trips: DataFrame, fixes: DataFrame, out_path: str, today: dt.date) -> None:
    """Add the statements of months that ended before ``today`` and are not yet written, partitioned by month."""
    due = monthly_statements(trips, fixes).where(F.col("month") < f"{today:%Y-%m}")
    written = stored_months(due, out_path, "month")
    (due.where(~F.col("month").isin(written)).hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out_path))


def driver_monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """What each driver is owed per month: new trips, and what changed on trips already settled."""
    return monthly_statements(tables.trips(spark, folder), tables.trip_fixes(spark, folder))


# Rebuilds the whole corrected table at every month's end and compares it with the one before.
DRIVER_MONTHLY_STATEMENTS_SQL = """
WITH months AS (
  SELECT DISTINCT date_trunc('month', moment AT TIME ZONE 'UTC') AS m
  FROM (SELECT recorded_at AS moment FROM cab_trips UNION ALL SELECT fixed_at FROM trip_fixes)),
ends AS (SELECT m, (m + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS closes FROM months),
latest AS (
  SELECT m, t.*, min(recorded_at) OVER (PARTITION BY m, trip_id) AS first_at
  FROM ends JOIN cab_trips t ON t.recorded_at < closes
  QUALIFY row_number() OVER (PARTITION BY m, trip_id ORDER BY recorded_at DESC,
    driver_id DESC NULLS LAST, gender DESC NULLS LAST, pickup_zone DESC NULLS LAST,
    dropoff_zone DESC NULLS LAST, n_passengers DESC NULLS LAST, trip_date DESC NULLS LAST,
    pickup_time DESC NULLS LAST, duration_min DESC NULLS LAST, tip DESC NULLS LAST,
    total_amount DESC NULLS LAST) = 1),
fixed AS (
  SELECT m, trip_id, bool_or(action = 'cancel') AS cancelled,
         arg_max(total_amount, (fixed_at, fix_id)) FILTER (WHERE total_amount IS NOT NULL) AS amount
  FROM ends JOIN trip_fixes ON fixed_at < closes GROUP BY m, trip_id),
closed AS (
  SELECT l.m, trip_id, driver_id, date_trunc('month', first_at AT TIME ZONE 'UTC') = l.m AS is_new,
         coalesce(cancelled, false) AS cancelled, coalesce(amount, total_amount, 0) AS raw
  FROM latest l LEFT JOIN fixed USING (m, trip_id)),
owed AS (SELECT *, CASE WHEN cancelled OR isnan(raw) THEN 0 ELSE raw END AS owes FROM closed),
previous AS (SELECT lead(m) OVER (ORDER BY m) AS next_m, m FROM months),
changes AS (
  SELECT m, driver_id, trip_id, owes AS now, 0 AS before FROM owed WHERE NOT is_new
  UNION ALL
  SELECT next_m, driver_id, trip_id, 0, owes FROM owed JOIN previous USING (m) WHERE next_m IS NOT NULL),
changed AS (SELECT m, driver_id, trip_id, sum(now) - sum(before) AS diff FROM changes GROUP BY ALL HAVING diff <> 0),
parts AS (
  SELECT m, driver_id, 1 AS n_new, owes AS new_amount, 0 AS n_changed, 0 AS adjustment FROM owed WHERE is_new AND NOT cancelled
  UNION ALL SELECT m, driver_id, 0, 0, 1, diff FROM changed)
SELECT driver_id, strftime(m, '%Y-%m') AS month, sum(n_new) AS n_new, sum(new_amount)::DOUBLE AS new_amount,
       sum(n_changed) AS n_changed, sum(adjustment)::DOUBLE AS adjustment, (sum(new_amount) + sum(adjustment))::DOUBLE AS payable
FROM parts WHERE driver_id IS NOT NULL GROUP BY driver_id, m
"""
