"""Compare newly landed trips with the trip history, attribute by attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import day_of_week
from fareflow.functions.cleaning import norm_gender, norm_pickup_time
from fareflow.operators.ranks import running_sums
from fareflow.plans import landing
from fareflow.sources import tables

CATEGORIES = ["driver_id", "gender", "pickup_zone", "dropoff_zone", "pickup_time", "weekday"]
AMOUNTS = ["n_passengers", "duration_min", "tip", "total_amount"]


def _values(trips: DataFrame, side: str) -> DataFrame:
    """One row per trip and attribute: its value as a category or as an amount, and 1 for its side."""
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    none = lambda kind: F.lit(None).cast(kind)
    item = lambda name, category, amount: F.struct(F.lit(name).alias("attribute"), category.alias("category"), amount.alias("amount"))
    items = [item(c, F.col(c).cast("string"), none("double")) for c in CATEGORIES]
    items += [item(c, none("string"), number(c)) for c in AMOUNTS]
    one = lambda name: F.lit(int(name == side)).cast("long").alias(name)
    return (trips.withColumn("weekday", day_of_week("trip_date")).select(F.explode(F.array(*items)).alias("v"))
            .select("v.*", one("old"), one("new")))


def attribute_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far each attribute's values in ``new`` have moved from those in ``old``.

    Both sides are reduced to counts per value in one aggregation. Amounts are
    compared by the greatest gap between the two cumulative shares, categories
    by half the sum of all gaps between shares. Both distances lie in 0 to 1.
    NaN counts as null. A distance is null if a side has no values.
    """
    counts = _values(old, "old").union(_values(new, "new")).groupBy("attribute", "category", "amount").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    filled = F.coalesce("category", F.col("amount").cast("string")).isNotNull()
    sums = counts.groupBy("attribute").agg(
        *[F.sum(s).alias(f"rows_{s}") for s in ("old", "new")],
        *[F.coalesce(F.sum(F.when(filled, F.col(s))), F.lit(0)).alias(f"n_{s}") for s in ("old", "new")])
    gap: Column = F.abs(F.col("old") / F.expr("nullif(n_old, 0)") - F.col("new") / F.expr("nullif(n_new, 0)"))
    totals = sums.select("attribute", "n_old", "n_new")
    categories = (counts.where("category IS NOT NULL").join(totals, "attribute").groupBy("attribute").agg((F.sum(gap) / 2).alias("distance")))
    amounts = (running_sums(counts.where("amount IS NOT NULL").drop("category"), "amount", ["old", "new"], ["attribute"])
               .join(totals, "attribute").groupBy("attribute").agg(F.max(gap).alias("distance")))
    names = old.sparkSession.createDataFrame([(c,) for c in CATEGORIES + AMOUNTS], "attribute string")
    share = lambda s: ((F.col(f"rows_{s}") - F.col(f"n_{s}")) / F.expr(f"nullif(rows_{s}, 0)")).alias(f"null_share_{s}")
    return (names.join(sums, "attribute", "left").join(categories.union(amounts), "attribute", "left")
            .select("attribute", *[F.coalesce(f"n_{s}", F.lit(0)).alias(f"n_{s}") for s in ("old", "new")], share("old"), share("new"), "distance"))


def trip_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the landed trips against the whole trip history."""
    history = tables.trips(spark, folder).withColumns({"gender": norm_gender("gender"), "pickup_time": norm_pickup_time("pickup_time")})
    return attribute_drift(history, landing.ingest_lines(tables.trip_files(spark, folder)))


TRIP_FEED_DRIFT_SQL = f"""
WITH landed AS ({landing.TRIP_CSV_INGEST_SQL}),
trips AS (
  SELECT 'old' AS side, driver_id, CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
         pickup_zone, dropoff_zone, CASE lower(trim(pickup_time)) WHEN 'day' THEN 'Day' WHEN 'night' THEN 'Night' END AS pickup_time,
         trip_date, n_passengers, duration_min, tip, total_amount FROM cab_trips
  UNION ALL
  SELECT 'new', driver_id, gender, pickup_zone, dropoff_zone, pickup_time, trip_date, n_passengers, duration_min, tip, total_amount
  FROM landed),
cells AS (
  SELECT side, unnest([{", ".join(f"{{'a': '{c}', 'c': CAST({'dayofweek(trip_date)' if c == 'weekday' else c} AS VARCHAR), 'x': NULL::DOUBLE}}" for c in CATEGORIES)},
                       {", ".join(f"{{'a': '{c}', 'c': NULL, 'x': CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END}}" for c in AMOUNTS)}]) AS v
  FROM trips),
counts AS (
  SELECT v.a AS attribute, v.c AS c, v.x AS x, count(*) FILTER (WHERE side = 'old') AS o, count(*) FILTER (WHERE side = 'new') AS n
  FROM cells GROUP BY ALL),
totals AS (
  SELECT attribute, sum(o) AS all_o, sum(n) AS all_n, coalesce(sum(o) FILTER (WHERE c IS NOT NULL OR x IS NOT NULL), 0) AS n_old,
         coalesce(sum(n) FILTER (WHERE c IS NOT NULL OR x IS NOT NULL), 0) AS n_new
  FROM counts GROUP BY attribute),
gaps AS (
  SELECT attribute, c, abs(sum(o) OVER w / nullif(n_old, 0) - sum(n) OVER w / nullif(n_new, 0)) AS gap
  FROM counts JOIN totals USING (attribute) WHERE c IS NOT NULL OR x IS NOT NULL
  WINDOW w AS (PARTITION BY attribute, c ORDER BY x))
SELECT attribute, CAST(n_old AS BIGINT) AS n_old, CAST(n_new AS BIGINT) AS n_new, (all_o - n_old) / nullif(all_o, 0) AS null_share_old,
       (all_n - n_new) / nullif(all_n, 0) AS null_share_new, distance
FROM totals LEFT JOIN (SELECT attribute, CASE WHEN max(c) IS NULL THEN max(gap) ELSE sum(gap) / 2 END AS distance
                       FROM gaps GROUP BY attribute) USING (attribute)
"""
