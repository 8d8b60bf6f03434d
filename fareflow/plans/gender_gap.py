"""Whether female and male drivers earn differently on like trips."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import day_of_week
from fareflow.functions.cleaning import norm_gender
from fareflow.sources import tables

# Every value of these has its own effect on the fare; a missing one counts as a value.
CODES = ["pickup_zone", "dropoff_zone", "pickup_time", "weekday"]
NUMBERS = ["one", "duration", "female", "amount"]
# Share of a column's squares below which what other columns leave of it counts as nothing.
NOTHING = 1e-10


def comparable_trips(trips: DataFrame) -> DataFrame:
    """Trips with a driver, a duration, an amount and a known gender: driver_id, the codes as text, and the numbers."""
    gender = norm_gender("gender")
    used = trips.where("driver_id IS NOT NULL AND duration_min IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)")
    code = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")).alias
    return used.where(gender.isNotNull()).select(
        "driver_id", code(F.col("pickup_zone"))("pickup_zone"), code(F.col("dropoff_zone"))("dropoff_zone"),
        code(F.lower(F.trim("pickup_time")))("pickup_time"), code(day_of_week("trip_date"))("weekday"),
        F.lit(1.0).alias("one"), F.col("duration_min").cast("double").alias("duration"),
        (gender == "F").cast("double").alias("female"), F.col("total_amount").alias("amount"))


def normal_equations(rows: DataFrame) -> tuple[np.ndarray, dict[tuple[str, str], int]]:
    """Cross products of the numbers and of one 0/1 column per value of each code, with each value's place.

    The trips are summed once per combination of codes. From these sums Spark
    derives the sums per pair of codes, and only those come to its driver: their
    number follows the square of the number of zones, not the trips.
    """
    products = [(a, b) for i, a in enumerate(NUMBERS) for b in NUMBERS[i:]]
    cells = rows.groupBy(*CODES).agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products])
    pairs = [[F.col(a), F.col(b)] for a, b in combinations(CODES, 2)]
    sums = cells.groupingSets([*pairs, *[[F.col(c)] for c in CODES], []], *CODES).agg(
        *[F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in products]).collect()
    place = {level: len(NUMBERS) + i for i, level in enumerate(sorted({(c, r[c]) for r in sums for c in CODES if r[c] is not None}))}
    matrix = np.zeros((len(NUMBERS) + len(place),) * 2)
    for r in sums:
        at = [place[c, r[c]] for c in CODES if r[c] is not None]
        if len(at) == 2:
            matrix[at[0], at[1]] = matrix[at[1], at[0]] = r.one_one
        elif len(at) == 1:
            matrix[at[0], at[0]] = r.one_one
            for i, name in enumerate(NUMBERS):
                matrix[at[0], i] = matrix[i, at[0]] = r[f"one_{name}"]
        else:
            for a, b in products:
                i, j = NUMBERS.index(a), NUMBERS.index(b)
                matrix[i, j] = matrix[j, i] = r[f"{a}_{b}"] or 0.0
    return matrix, place


def explain(matrix: np.ndarray, target: int, by: list[int]) -> np.ndarray:
    """Least squares weights of the columns ``by`` for one column; dependent columns share their effect."""
    scale = np.sqrt(np.diag(matrix))
    scale = np.where(scale > 0, scale, 1)
    near = matrix / np.outer(scale, scale)
    weights = np.zeros(len(matrix))
    weights[by] = np.linalg.pinv(near[np.ix_(by, by)], rcond=1e-12, hermitian=True) @ near[by, target] * scale[target] / scale[by]
    return weights


def adjusted_gap(trips: DataFrame) -> DataFrame:
    """One row: the plain difference in mean fare, and the one left between like trips, with its error and p-value.

    Least squares explains the fare by gender, duration, both zones, time of day
    and weekday. The standard error treats all trips of one driver as related.
    Without both genders on like trips the adjusted figures are null.
    """
    rows = comparable_trips(trips)
    matrix, place = normal_equations(rows)
    one, duration, female, amount = range(len(NUMBERS))
    others = [one, duration, *place.values()]
    fare, gender = explain(matrix, amount, [female, *others]), explain(matrix, female, others)
    n, n_female = matrix[one, one], matrix[one, female]

    fitted = rows
    both = {"fare": F.lit(float(fare[one])) + F.col("duration") * float(fare[duration]) + F.col("female") * float(fare[female]),
            "gender": F.lit(float(gender[one])) + F.col("duration") * float(gender[duration])}
    for c in CODES:
        effects = [(value, float(fare[i]), float(gender[i])) for (code, value), i in place.items() if code == c]
        fitted = fitted.join(rows.sparkSession.createDataFrame(effects, f"{c} string, fare_{c} double, gender_{c} double"), c)
        both = {k: e + F.col(f"{k}_{c}") for k, e in both.items()}
    left = F.col("female") - both["gender"]
    drivers = fitted.groupBy("driver_id").agg(F.sum(left * (F.col("amount") - both["fare"])).alias("pull"), F.sum(left * left).alias("free"))
    n_drivers, pull, free = drivers.agg(F.count("*"), F.sum(F.col("pull") * F.col("pull")), F.sum("free")).first()

    raw = gap = error = p = None
    if 0 < n_female < n:
        raw = float(matrix[female, amount] / n_female - (matrix[one, amount] - matrix[female, amount]) / (n - n_female))
        if free > NOTHING * n_female:
            gap, error = float(fare[female]), math.sqrt(pull) / free
            p = math.erfc(abs(gap / error) / math.sqrt(2)) if error else None
    return rows.sparkSession.createDataFrame(
        [(int(n), n_drivers, raw, gap, error, p)],
        "n_trips long, n_drivers long, raw_gap double, adjusted_gap double, standard_error double, p_value double")


def gender_gap_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Whether female and male drivers earn differently once place, time and length of their trips are accounted for."""
    return adjusted_gap(tables.trips(spark, folder))
