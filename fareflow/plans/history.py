"""Trip history: delivery deduplication, correction replay, as-of state, fix auditing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import calendar as cal
from fareflow.operators.latest import apply_fixes, latest_per_key
from fareflow.operators.months import replace_months
from fareflow.sources import tables

# Ordering used to choose among deliveries of one trip: latest record first,
# then the other columns in table order.
DELIVERY_ORDER = ["recorded_at"] + tables.TRIP_VALUE_COLUMNS


def latest_deliveries(trips: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per trip_id: the delivery with the greatest recorded_at (ties: last by other columns)."""
    t = trips.select(*tables.TRIP_COLUMNS)
    return latest_per_key(t, "trip_id", DELIVERY_ORDER, count_as=count_as)


def trip_history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The trip history reduced to its latest delivery per trip, with the number of copies."""
    return latest_deliveries(tables.trips(spark, folder), count_as="n_copies")


def write_deduplicated(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the deduplicated trip table, partitioned by trip month ('yyyy-MM')."""
    replace_months(trip_history_dedup(spark, folder), out_path)


_LATEST_ROW_SQL = """
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS n_copies,
           row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC,
             driver_id DESC NULLS LAST, gender DESC NULLS LAST, pickup_zone DESC NULLS LAST,
             dropoff_zone DESC NULLS LAST, n_passengers DESC NULLS LAST, trip_date DESC NULLS LAST,
             pickup_time DESC NULLS LAST, duration_min DESC NULLS LAST, tip DESC NULLS LAST,
             total_amount DESC NULLS LAST) AS rn
    FROM {source}) WHERE rn = 1
"""

TRIP_HISTORY_DEDUP_SQL = """
SELECT trip_id, driver_id, gender, pickup_zone, dropoff_zone, n_passengers, trip_date, pickup_time,
       duration_min, tip, total_amount, recorded_at, n_copies
FROM (""" + _LATEST_ROW_SQL.format(source="cab_trips") + ")"


def trip_fix_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated history with the correction log applied (cancels removed)."""
    base = latest_deliveries(tables.trips(spark, folder))
    return apply_fixes(base, tables.trip_fixes(spark, folder))


_FIXED_SQL = """
WITH base AS ({latest}),
fx AS (SELECT * FROM {fixes} WHERE trip_id IN (SELECT trip_id FROM base)),
s AS (
  SELECT trip_id, count(*) AS n_fixes, max(fixed_at) AS last_fixed_at,
         bool_or(action = 'cancel') AS cancelled,
         arg_max(tip, (fixed_at, fix_id)) FILTER (WHERE tip IS NOT NULL) AS new_tip,
         arg_max(total_amount, (fixed_at, fix_id)) FILTER (WHERE total_amount IS NOT NULL) AS new_total,
         arg_max(pickup_zone, (fixed_at, fix_id)) FILTER (WHERE pickup_zone IS NOT NULL) AS new_pu,
         arg_max(dropoff_zone, (fixed_at, fix_id)) FILTER (WHERE dropoff_zone IS NOT NULL) AS new_do
  FROM fx GROUP BY trip_id)
SELECT b.trip_id, b.driver_id, b.gender, coalesce(s.new_pu, b.pickup_zone) AS pickup_zone,
       coalesce(s.new_do, b.dropoff_zone) AS dropoff_zone, b.n_passengers, b.trip_date, b.pickup_time,
       b.duration_min, coalesce(s.new_tip, b.tip) AS tip, coalesce(s.new_total, b.total_amount) AS total_amount,
       b.recorded_at{extra}
FROM base b LEFT JOIN s USING (trip_id)
WHERE NOT coalesce(s.cancelled, false)
"""

TRIP_FIX_MERGE_SQL = _FIXED_SQL.format(
    latest=_LATEST_ROW_SQL.format(source="cab_trips"), fixes="trip_fixes",
    extra=", coalesce(s.n_fixes, 0) AS n_fixes, s.last_fixed_at")

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _as_of_literal(as_of: dt.datetime):
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def trip_state_as_of(spark: SparkSession, folder: str,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The corrected trip table as it stood at ``as_of`` (UTC), for restating past reports.

    Only deliveries recorded and fixes made at or before ``as_of`` are used;
    both filters reach the Parquet scans.
    """
    cut = _as_of_literal(as_of)
    trips = tables.trips(spark, folder).where(F.col("recorded_at") <= cut)
    fixes = tables.trip_fixes(spark, folder).where(F.col("fixed_at") <= cut)
    return apply_fixes(latest_deliveries(trips), fixes, with_counts=False)


TRIP_STATE_AS_OF_SQL = _FIXED_SQL.format(
    latest=_LATEST_ROW_SQL.format(
        source="(SELECT * FROM cab_trips WHERE recorded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')"),
    fixes="(SELECT * FROM trip_fixes WHERE fixed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')",
    extra="")


def trip_fix_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes naming a trip_id that is nowhere in the trip history."""
    known = tables.trips(spark, folder).select("trip_id")
    fixes = tables.trip_fixes(spark, folder).select("fix_id", "trip_id", "fixed_at", "action")
    return fixes.join(known, "trip_id", "left_anti").select("fix_id", "trip_id", "fixed_at", "action")


TRIP_FIX_ORPHANS_SQL = """
SELECT fix_id, trip_id, fixed_at, action FROM trip_fixes
WHERE trip_id NOT IN (SELECT trip_id FROM cab_trips)
"""


def fix_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly corrections and their net effect on recorded revenue.

    Each trip's fixes are walked in (fixed_at, fix_id) order from the latest
    delivery's amount; an update with a new total, or a cancel (new amount 0),
    changes the running amount by new minus old. Those changes telescope: in
    one month a trip's changes sum to the last amount set in the month minus
    the last amount set before it (or the base). When the base is null the
    first change has no value and the sum starts from the month's first
    amount set instead. So the job is aggregations per (trip, month), plus a
    window over at most one row per month per trip: a trip fixed millions of
    times never lands in one task.
    """
    base = latest_deliveries(tables.trips(spark, folder)).select(
        "trip_id", F.col("total_amount").alias("_base"))
    fixes = tables.trip_fixes(spark, folder).join(base.select("trip_id"), "trip_id", "left_semi")
    month = cal.utc_year_month("fixed_at").alias("month")
    is_update = F.col("action") == "update"
    is_cancel = F.col("action") == "cancel"
    counts = fixes.groupBy(month).agg(F.count(F.when(is_update, 1)).alias("n_updates"),
                                      F.count(F.when(is_cancel, 1)).alias("n_cancels"))
    sets = (F.when(is_update & F.col("total_amount").isNotNull(), F.col("total_amount"))
            .when(is_cancel, F.lit(0.0)))
    setting = fixes.select("trip_id", month, "fixed_at", "fix_id", sets.alias("_set")).where(
        F.col("_set").isNotNull())
    per_month = setting.groupBy("trip_id", "month").agg(
        F.max(F.struct("fixed_at", "fix_id", "_set"))["_set"].alias("_last"),
        F.min(F.struct("fixed_at", "fix_id", "_set"))["_set"].alias("_first"))
    before = F.lag("_last").over(Window.partitionBy("trip_id").orderBy("month"))
    walked = per_month.join(base, "trip_id").withColumn("_before", before)
    start = F.coalesce(F.col("_before"), F.col("_base"), F.col("_first"))
    deltas = walked.groupBy("month").agg(F.sum(F.col("_last") - start).alias("_delta"))
    return (counts.join(deltas, "month", "left")
            .select("month", "n_updates", "n_cancels",
                    F.coalesce(F.col("_delta"), F.lit(0.0)).alias("amount_delta")))


FIX_REVENUE_IMPACT_SQL = """
WITH base AS (SELECT trip_id, total_amount AS base FROM (""" + _LATEST_ROW_SQL.format(source="cab_trips") + """)),
f AS (SELECT x.*, b.base,
        CASE WHEN action = 'update' AND total_amount IS NOT NULL THEN total_amount
             WHEN action = 'cancel' THEN 0.0 END AS sets
      FROM trip_fixes x JOIN base b USING (trip_id)),
w AS (SELECT *,
        max(CASE WHEN sets IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY trip_id ORDER BY fixed_at, fix_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_set,
        last(sets IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY fixed_at, fix_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_set
      FROM f),
c AS (SELECT *, CASE WHEN coalesce(prior_set, 0) = 1 THEN last_set ELSE base END AS running FROM w)
SELECT strftime(fixed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) FILTER (WHERE action = 'update') AS n_updates,
       count(*) FILTER (WHERE action = 'cancel') AS n_cancels,
       coalesce(sum(CASE WHEN action = 'update' AND total_amount IS NOT NULL THEN total_amount - running
                         WHEN action = 'cancel' THEN -running END), 0.0) AS amount_delta
FROM c GROUP BY 1
"""


def trip_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids delivered more than once, whether the copies agree, and their time span."""
    t = tables.trips(spark, folder)
    rows = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n_amounts = F.count("total_amount")
    g = rows.groupBy("trip_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        # A missing amount beside a present one is a difference too.
        F.when(n_amounts == 0, False).otherwise((n_amounts < F.count(F.lit(1))) | (F.min("total_amount") != F.max("total_amount"))).alias("amounts_differ"))
    return g.where(F.col("n_rows") > 1).select(
        "trip_id", "n_rows", "n_distinct", "first_recorded_at", "last_recorded_at", "amounts_differ")


TRIP_DUPLICATE_REPORT_SQL = """
SELECT trip_id, count(*) AS n_rows,
       count(DISTINCT (driver_id, gender, pickup_zone, dropoff_zone, n_passengers, trip_date, pickup_time,
                       duration_min, tip, total_amount, recorded_at)) AS n_distinct,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       count(DISTINCT total_amount) + max(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) > 1 AS amounts_differ
FROM cab_trips GROUP BY trip_id HAVING count(*) > 1
"""
