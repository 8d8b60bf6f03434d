"""Group drivers by how much, when and how profitably they drive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import norm_pickup_time
from fareflow.session import scratch_path
from fareflow.sources import tables

MEASURES = ["avg_amount", "avg_duration", "avg_tip", "night_share"]
# Scaled measures are whole numbers of this unit, so that their sums do not depend on the order of rows.
UNIT = 1e-6
# Largest move of a centre, in scaled measures, that still counts as standing still.
STILL = 2e-5
MAX_ROUNDS = 10_000


def driver_measures(trips: DataFrame) -> DataFrame:
    """One row per driver with trips, mean amount, duration and tip, and the share of night trips.

    Drivers without any amount, duration or tip are absent. NaN counts as missing.
    """
    mean = lambda c: F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")))
    night = F.coalesce(norm_pickup_time("pickup_time") == "Night", F.lit(False)).cast("double")
    return (trips.where("driver_id IS NOT NULL").groupBy("driver_id").agg(
        F.count("*").alias("n_trips"), mean("total_amount").alias("avg_amount"), mean("duration_min").alias("avg_duration"),
        mean("tip").alias("avg_tip"), F.avg(night).alias("night_share")).dropna())


def scaled(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Add each measure shifted to mean 0 and scaled to standard deviation 1, in whole units; a constant measure is 0."""
    sums = rows.agg(*[f(m).alias(f"{name}_{kind}") for name, m in measures.items() for kind, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()

    def scale(name: str, m: Column) -> Column:
        mean, spread = sums[f"{name}_mean"], sums[f"{name}_spread"]
        constant = not spread or spread <= 1e-12 * abs(mean)
        return F.lit(0).cast("long") if constant else F.round((m - mean) / (spread * UNIT)).cast("long")

    return rows.withColumns({name: scale(name, m) for name, m in measures.items()})


def nearest_centre(points: list[str], centres: list[tuple]) -> Column:
    """(squared distance, number) of the nearest centre, ties to the smaller number."""
    distance = lambda centre: sum((F.col(p) - float(x)) * (F.col(p) - float(x)) for p, x in zip(points, centre))
    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres)]))


def cluster(rows: DataFrame, points: list[str], key: str, k: int, seed: int) -> DataFrame:
    """Add ``segment``, 0 to k - 1: the group whose mean is nearest to the row's ``points``.

    The first centres are rows drawn with a chance in proportion to their squared
    distance from the centres before. The draw hashes the seed and the key, so it
    does not depend on how rows are laid out. Then rows join their nearest centre
    and centres move to the mean of their rows, until all stand still. A group
    that loses all its rows restarts at the row farthest from its centre. With
    fewer than k different rows there are fewer groups.
    """
    centres: list[tuple] = []
    for i in range(k):
        draw = (F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
        away = nearest_centre(points, centres)["distance"] if centres else F.lit(1.0)
        chosen = rows.where(away > 0).select(F.min(F.struct((-F.log(draw) / away).alias("turn"), key, *points)).alias("row")).first().row
        if chosen is None:
            break
        centres.append(tuple(chosen[p] for p in points))
    if not centres:
        return rows.withColumn("segment", F.lit(0))
    for _ in range(MAX_ROUNDS):
        placed = rows.select(*points, key, nearest_centre(points, centres).alias("near"))
        groups = {g.segment: g for g in placed.groupBy("near.segment").agg(
            F.count("*").alias("n"), F.max(F.struct("near.distance", key, *points)).alias("far"),
            *[F.sum(p).alias(f"sum_{p}") for p in points]).collect()}
        moved = [tuple(groups[i][f"sum_{p}"] / groups[i].n for p in points) if i in groups else None for i in range(len(centres))]
        far = sorted((g.far for g in groups.values()), key=lambda f: (f.distance, f[key]))
        moved = [c or tuple(far.pop()[p] for p in points) for c in moved]
        still = all(sum((a - b) ** 2 for a, b in zip(*pair)) * UNIT ** 2 <= STILL ** 2 for pair in zip(centres, moved))
        if still:
            return rows.withColumn("segment", nearest_centre(points, centres)["segment"])
        centres = moved
    raise ArithmeticError(f"segments did not settle within {MAX_ROUNDS} rounds")


def driver_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 10) -> DataFrame:
    """Every driver's measures and segment."""
    drivers = driver_measures(tables.trips(spark, folder))
    path = scratch_path(spark, "driver-measures")
    drivers.write.parquet(path)
    kept = spark.read.schema(drivers.schema).parquet(path)
    measures = {f"_{c}": F.col(c) for c in MEASURES} | {"_n_trips": F.log("n_trips")}
    return cluster(scaled(kept, measures), list(measures), "driver_id", k, seed).select(*drivers.columns, "segment")
