"""Two-key pivot tables with pandas ``pivot_table`` semantics, kept distributed.

The matrix is produced in long form (row key, column key, value): one
aggregation over both keys, with map-side partial aggregation. A wide form
with one column per column-key value is available for display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Scale by 10**digits, round to the nearest integer with halves to even, unscale.

    This is how pandas rounds; ``F.round`` (half up) and ``F.bround`` on the
    unscaled value differ on values like 0.545 and 1.015.
    """
    scale = 10.0 ** digits
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _aggregate(agg: str, v: Column) -> Column:
    if agg == "mean":
        return F.avg(v)
    if agg == "count":
        return F.count(v)
    if agg == "sum":
        # pandas gives a sum only where there is at least one value.
        return F.when(F.count(v) > 0, F.sum(v))
    if agg == "min":
        return F.min(v)
    if agg == "max":
        return F.max(v)
    if agg == "median":
        return F.percentile(v, 0.5)
    if agg == "std":
        return F.stddev_samp(v)
    if agg == "var":
        return F.var_samp(v)
    if agg == "nunique":
        return F.count_distinct(v)
    raise ValueError(f"unsupported pivot aggregate {agg!r}; use one of {sorted(AGGREGATES)}")


AGGREGATES = {"mean", "count", "sum", "min", "max", "median", "std", "var", "nunique"}


def pivot_long(df: DataFrame, row_key: str, col_key: str, value: str, agg: str,
               out: str | None = None, keep_empty: bool = False) -> DataFrame:
    """Aggregate ``value`` over (row_key, col_key) pairs.

    Rows with a null key are left out, as pandas does. Pairs whose result is
    null are dropped unless ``keep_empty`` (a count over only null values is 0,
    not null, so count cells are kept).
    """
    out = out or f"{agg}_{value}"
    cells = (df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
             .groupBy(row_key, col_key).agg(_aggregate(agg, F.col(value)).alias(out)))
    return cells if keep_empty else cells.where(F.col(out).isNotNull())


def pivot_wide(long: DataFrame, row_key: str, col_key: str, cell: str,
               col_values: list | None = None) -> DataFrame:
    """Spread a long-form matrix into one column per column-key value.

    Passing the known ``col_values`` skips the extra job that discovers them.
    """
    g = long.groupBy(row_key)
    g = g.pivot(col_key, col_values) if col_values is not None else g.pivot(col_key)
    return g.agg(F.first(cell)).orderBy(row_key)
