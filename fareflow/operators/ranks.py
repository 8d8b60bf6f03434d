"""Exact global order positions without a single-task window.

``Window.orderBy(x)`` with no partition sends every row to one task. Instead:

1. count rows per distinct value (map-side partial aggregation, so one value
   held by a third of the table is still one row);
2. cut the distinct values into buckets at approximate quantile bounds, fixed
   as literals, so equal values always share a bucket;
3. count rows per bucket (a few hundred rows) and turn the counts into offsets;
4. add each offset to a running sum over a window partitioned by bucket.

Approximate bounds only affect balance; positions are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 200


def bucket_of(value_col: str, bounds: list[float]):
    """Index of the bucket holding a value: the number of bounds strictly below it."""
    v = F.col(value_col)

    def search(lo: int, hi: int):
        # Bucket index in [lo, hi] given bounds[lo - 1] < v <= bounds[hi] (binary search).
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v <= F.lit(float(bounds[mid])), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(bounds))


def value_positions(df: DataFrame, value: str, groups: list[str] | None = None,
                    n_buckets: int = DEFAULT_BUCKETS, rel_err: float = 1e-3,
                    with_centre: bool = False) -> DataFrame:
    """One row per (groups, distinct value) with its multiplicity and position.

    Columns: the group columns, ``value``, ``cnt`` (rows holding the value),
    ``start`` (rows in the group with a smaller value) and ``n`` (rows in the
    group). The value's rows occupy 1-based positions start + 1 .. start + cnt.
    Null values must be filtered out by the caller. With ``with_centre`` a
    column ``centre`` holds the approximate median of all values, a shift
    that keeps later sums of squares well conditioned.
    """
    groups = list(groups or [])
    vc = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(vc.approxQuantile(value, probs, rel_err))) if n_buckets > 1 else []
    vc = vc.withColumn("_b", bucket_of(value, bounds))
    per_bucket = vc.groupBy(*groups, "_b").agg(F.sum("cnt").alias("_bc"))
    in_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    running = in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_bucket.select(
        *groups, "_b",
        (F.sum("_bc").over(running) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(in_group).alias("n"))
    located = vc.join(offsets, groups + ["_b"])
    w = (Window.partitionBy(*groups, "_b").orderBy(value)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    extra = [F.lit(float(bounds[len(bounds) // 2]) if bounds else 0.0).alias("centre")] if with_centre else []
    return located.select(
        *groups, value, "cnt",
        (F.col("_off") + F.sum("cnt").over(w) - F.col("cnt")).alias("start"), "n", *extra)


def mid_ranks(df: DataFrame, value: str, groups: list[str] | None = None,
              n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(groups, value, rank, n): ties get the mean of the 1-based ranks they span."""
    vp = value_positions(df, value, groups, n_buckets)
    return vp.select(*(groups or []), value,
                     (F.col("start") + (F.col("cnt") + 1) / 2.0).alias("rank"), "n")


def running_sums(values: DataFrame, value: str, sums: list[str], groups: list[str], bucket_rows: int = 100_000) -> DataFrame:
    """Replace each column of ``sums`` by its running total over the values up to and including each row's.

    Args:
        values: One row per (groups, value), without null values.
        bucket_rows: About as many values are ordered by one task.
    """
    n_buckets = 1 + values.count() // bucket_rows
    bounds = sorted(set(values.approxQuantile(value, [i / n_buckets for i in range(1, n_buckets)], 0.1 / n_buckets))) if n_buckets > 1 else []
    placed = values.withColumn("_b", bucket_of(value, bounds))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "_b").agg(*[F.sum(c).alias(f"_all_{c}") for c in sums])
    starts = totals.select(*groups, "_b", *[F.coalesce(F.sum(f"_all_{c}").over(before), F.lit(0)).alias(f"_start_{c}") for c in sums])
    within = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(starts, [*groups, "_b"]).select(
        *groups, value, *[(F.col(f"_start_{c}") + F.sum(c).over(within)).alias(c) for c in sums])
