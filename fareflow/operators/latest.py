"""Latest-record selection and correction-log replay, as plain aggregations.

"Keep the latest row per key" is written as ``max(struct(order..., payload...))``
grouped by the key rather than as a ``row_number`` window. The aggregate is
merged map-side, so a key delivered millions of times (a hot trip id, a group
of exact copies) shrinks to one row per partition before the shuffle; a window
would drag every copy into one task.

Struct comparison is field by field, ascending, nulls first, which gives the
documented tie-break: among rows with the greatest ordering fields, the one
that is last when the remaining columns are sorted ascending, nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIX_FIELDS = ["tip", "total_amount", "pickup_zone", "dropoff_zone"]


def latest_per_key(df: DataFrame, key: str, order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` then by every other column.

    Output columns keep the input's order. With ``count_as``, the number of
    input rows per key is added under that name.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = order + rest
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_top")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(key).agg(*aggs)
    out = [F.col(key) if c == key else F.col("_top")[c].alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return g.select(*out)


def _latest_value(field: str) -> Column:
    """The latest fix (by fixed_at, then fix_id) carrying a non-null ``field``, as a struct."""
    carries = F.col(field).isNotNull()
    return F.max(F.when(carries, F.struct("fixed_at", "fix_id", F.col(field).alias("value"))))


def partial_fix_summary(fixes: DataFrame) -> DataFrame:
    """Per corrected trip, a mergeable summary of some of its fixes.

    Every field is combined with sum or max, so summaries of any split of the
    log (micro-batches, restarts) merge into the summary of the whole log.
    """
    return fixes.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.max("fixed_at").alias("last_fixed_at"),
        F.max((F.col("action") == "cancel").cast("int")).alias("_cancelled"),
        *[_latest_value(c).alias(f"_new_{c}") for c in FIX_FIELDS])


def merge_fix_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial summaries of the same trips into one summary per trip."""
    return parts.groupBy("trip_id").agg(
        F.sum("n_fixes").alias("n_fixes"), F.max("last_fixed_at").alias("last_fixed_at"),
        F.max("_cancelled").alias("_cancelled"),
        *[F.max(f"_new_{c}").alias(f"_new_{c}") for c in FIX_FIELDS])


def summarise_fixes(fixes: DataFrame) -> DataFrame:
    """One row per corrected trip: fix count, last fix time, cancel flag, latest new values."""
    return partial_fix_summary(fixes)


def apply_summary(trips: DataFrame, s: DataFrame, with_counts: bool = True) -> DataFrame:
    """Apply per-trip fix summaries to one-row-per-trip data (see ``apply_fixes``)."""
    j = trips.join(s, "trip_id", "left").where(F.coalesce(F.col("_cancelled"), F.lit(0)) == 0)
    cols = [F.coalesce(F.col(f"_new_{c}.value"), F.col(c)).alias(c) if c in FIX_FIELDS else F.col(c)
            for c in trips.columns]
    if with_counts:
        cols += [F.coalesce(F.col("n_fixes"), F.lit(0)).cast("long").alias("n_fixes"), F.col("last_fixed_at")]
    return j.select(*cols)


def apply_fixes(trips: DataFrame, fixes: DataFrame, with_counts: bool = True) -> DataFrame:
    """Replay a correction log over one-row-per-trip data.

    Cancelled trips are removed; each correctable field takes the latest
    non-null corrected value, else keeps its own. Fixes of unknown trips drop
    out of the left join. Both sides are aggregates keyed by trip_id, so the
    join reuses their hash partitioning. Re-applying the same log is a no-op.
    """
    return apply_summary(trips, summarise_fixes(fixes), with_counts)
