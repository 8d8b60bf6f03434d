"""Tables partitioned by trip month, replaced month by month."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import year_month

MONTH = "trip_month"


def stored_months(rows: DataFrame, path: str, column: str = MONTH) -> list[str | None]:
    """Months that the table at ``path`` has in its partition ``column``; none if there is no table yet."""
    spark = rows.sparkSession
    try:
        table = spark.read.schema(rows.drop(column).schema.add(column, "string")).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row[0] for row in table.select(column).distinct().collect()]


def replace_months(rows: DataFrame, path: str) -> None:
    """Make the table at ``path`` hold exactly ``rows``, partitioned by the month of trip_date.

    Spark writes each month beside the old one and swaps it in when all tasks
    are done, so a job that fails leaves the old months. Months that have no
    rows any more are then emptied. The number of files follows the month's size.
    """
    before = stored_months(rows, path)
    (rows.withColumn(MONTH, year_month("trip_date")).hint("rebalance", MONTH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
    if not before:
        return
    now = {row[0] for row in rows.select(year_month("trip_date")).distinct().collect()}
    for month in set(before) - now:
        folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/{MONTH}={folder}")
