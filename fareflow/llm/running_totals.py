"""Running totals over a whole table in a seeded order, without a single task that sorts all rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, size: str, by: list[str], group: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Add what lies before each row: ``size_before`` and ``rows_before``.

    Rows are dealt to buckets by a seeded hash of the ``by`` columns, so a hot
    group spreads over all buckets. Bucket totals give each bucket its start;
    rows are ordered only within their bucket. There are as many buckets as the
    square root of the row count, so no window holds more than about that many rows.

    Args:
        size: Name of a long column without nulls.
        by: Columns that fix the order. Rows that agree in all of them may swap places.
        group: Columns within which totals are kept apart.
    """
    group = group or []
    n_buckets = max(1, math.isqrt(rows.count()))
    placed = rows.withColumn("_place", F.xxhash64(F.lit(seed), *by)).withColumn(
        "_bucket", F.expr(f"pmod(_place, {n_buckets})"))
    totals = placed.groupBy(*group, "_bucket").agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(c).alias(f"_of_{c}") for c in group], F.col("_bucket").alias("_start_bucket"),
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_start"),
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_start"))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_place", *by)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumns({"_size_inside": F.coalesce(F.sum(size).over(before), F.lit(0)),
                                  "_rows_inside": F.row_number().over(inside) - 1})
    match = F.col("_bucket") == F.col("_start_bucket")
    for c in group:
        match &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return counted.join(starts, match).select(
        *rows.columns, (F.col("_size_start") + F.col("_size_inside")).alias("size_before"),
        (F.col("_rows_start") + F.col("_rows_inside")).alias("rows_before"))
