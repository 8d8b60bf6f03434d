"""Which trip attributes drive the fare."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import month_name
from fareflow.sources import tables

NUMBERS = ["driver_id", "pickup_zone", "dropoff_zone", "n_passengers", "duration_min", "tip"]
CODES = ["gender", "pickup_time", "month"]
LABEL = "total_amount"


def cross_products(rows: DataFrame, numbers: list[str], codes: list[str]) -> tuple[np.ndarray, list[str], float]:
    """Centred cross products of all numbers and of one 0/1 column per value of each code.

    One pass over ``rows`` gives counts, means and covariances per combination of
    codes; only these come to Spark's driver. Means and covariances merge without
    the loss of digits that plain sums of squares of large ids would have.

    Returns:
        The matrix, the column or code that each of its rows belongs to, and the number of rows.
    """
    pairs = [(i, j) for i in range(len(numbers)) for j in range(i + 1)]
    number = [F.col(c).cast("double") for c in numbers]
    cells = rows.groupBy(*codes).agg(F.count("*"), *[F.avg(x) for x in number], *[F.covar_pop(number[i], number[j]) for i, j in pairs]).collect()
    n = np.array([c[len(codes)] for c in cells], float)
    means = np.array([c[len(codes) + 1:len(codes) + 1 + len(numbers)] for c in cells], float).reshape(len(cells), len(numbers))
    levels = [(k, v) for k in range(len(codes)) for v in {c[k]: None for c in cells}]
    member = np.array([[c[k] == v for k, v in levels] for c in cells], float).reshape(len(cells), len(levels))
    columns = np.hstack([means, member])
    columns = columns - (n @ columns / max(n.sum(), 1) if len(cells) else 0)
    matrix = columns.T @ (columns * n[:, None])
    for at, (i, j) in enumerate(pairs, len(codes) + 1 + len(numbers)):
        inside = sum(c[at] * w for c, w in zip(cells, n))
        matrix[i, j] += inside
        if i != j:
            matrix[j, i] += inside
    return matrix, numbers + [codes[k] for k, _ in levels], float(n.sum())


def squared_error(matrix: np.ndarray, label: int, used: np.ndarray) -> float:
    """Sum of squared residuals of the best fit of one column by ``used`` others; dependent columns do no harm."""
    scale = np.sqrt(np.diag(matrix))
    used = used[scale[used] > 0]
    if not scale[label]:
        return 0.0
    near = matrix / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
    values, vectors = np.linalg.eigh(near[np.ix_(used, used)])
    kept = values > 1e-11 * max(values.max(initial=0), 1)
    explained = ((vectors[:, kept].T @ near[used, label]) ** 2 / values[kept]).sum()
    return float(max(0.0, 1 - explained) * matrix[label, label])


def attribute_errors(rows: DataFrame, numbers: list[str], codes: list[str], label: str) -> DataFrame:
    """Mean squared error of least squares with an intercept, with all attributes and without each: attribute, mse_full, mse_without, error_ratio.

    Errors are null without rows; the ratio is null if the full fit leaves no error.
    """
    matrix, owner, n = cross_products(rows, [*numbers, label], codes)
    owner = np.array(owner)
    place = len(numbers)
    error = lambda left_out: squared_error(matrix, place, np.flatnonzero((owner != label) & (owner != left_out))) / n if n else None
    full = error(None)
    out = [(a, full, error(a)) for a in numbers + codes]
    return rows.sparkSession.createDataFrame(
        [(a, f, w, w / f if f else None) for a, f, w in out], "attribute string, mse_full double, mse_without double, error_ratio double")


def fare_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse the least-squares fare model gets without each attribute."""
    trips = tables.trips(spark, folder)
    usable = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in [*NUMBERS, LABEL])
    return attribute_errors(trips.where(usable).withColumn("month", month_name("trip_date")), NUMBERS, CODES, LABEL)
