"""Each current driver's chance of not driving next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.session import scratch_path
from fareflow.sources import tables

MEASURES = ["trips_now", "trips_before", "idle"]


def driver_months(trips: DataFrame) -> DataFrame:
    """One row per driver and month with trips: the three measures, and whether the driver was gone the month after.

    Months count from year 0. The trips are summed per driver and month first,
    so the window over a driver holds one row per month.
    """
    by_month = Window.partitionBy("driver_id").orderBy("month")
    month = F.year("trip_date") * 12 + F.month("trip_date")
    months = (trips.where("driver_id IS NOT NULL AND trip_date IS NOT NULL").groupBy("driver_id", month.alias("month"))
              .agg(F.count("*").alias("n_trips"), F.max("trip_date").alias("last_day")))
    before = F.when(F.lag("month").over(by_month) == F.col("month") - 1, F.lag("n_trips").over(by_month)).otherwise(0)
    gone = F.coalesce(F.lead("month").over(by_month) != F.col("month") + 1, F.lit(True))
    idle_days = F.date_diff(F.last_day("last_day"), "last_day")
    return months.select("driver_id", "month", "n_trips", idle_days.alias("idle_days"), F.log("n_trips").alias("trips_now"),
                         F.log1p(before).alias("trips_before"), (idle_days / 30).alias("idle"), gone.cast("double").alias("gone"))


def churn_risk(trips: DataFrame) -> DataFrame:
    """Drivers with trips in the last month: driver_id, n_trips, idle_days and risk.

    A logistic model learns from all months between the first and the last. Its
    penalty is half the sum of the squared weights against the summed loss. If
    all its cases ended alike, that is the risk; without cases it is null.
    """
    spark = trips.sparkSession
    path = scratch_path(spark, "driver-months")
    driver_months(trips).write.parquet(path)
    cases = spark.read.parquet(path)
    first, last = cases.agg(F.min("month"), F.max("month")).first()
    training = cases.where((F.col("month") > F.lit(first)) & (F.col("month") < F.lit(last)))
    n, share = training.agg(F.count("*"), F.avg("gone")).first()
    current = cases.where(F.col("month") == F.lit(last))
    if not n or share in (0.0, 1.0):
        return current.select("driver_id", "n_trips", "idle_days", F.lit(share).cast("double").alias("risk"))
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="measures")
    alike = training.groupBy(*MEASURES, "gone").agg(F.count("*").cast("double").alias("n"))
    # MLlib averages the loss over the cases, so the penalty is divided by their number too.
    model = LogisticRegression(featuresCol="measures", labelCol="gone", weightCol="n", regParam=1 / n, standardization=False,
                               tol=1e-14, maxIter=1000).fit(vectors.transform(alike))
    risk = vector_to_array("probability")[1]
    return model.transform(vectors.transform(current)).select("driver_id", "n_trips", "idle_days", risk.alias("risk"))


def driver_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each current driver's chance of not driving next month."""
    return churn_risk(tables.trips(spark, folder))
