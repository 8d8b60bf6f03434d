"""Where drivers should wait: the value of a pickup, later fares included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import scratch_path
from fareflow.sources import tables

LATER_FARES = 0.9
# Steps between two corrections of the solution.
STEPS = 5
MAX_ROUNDS = 200


def zone_moves(trips: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Trips and amounts by pair of listed zones: zone_id, to_zone, n, amount. Rows without an amount do not count."""
    pairs = (trips.where("total_amount IS NOT NULL AND NOT isnan(total_amount)")
             .groupBy(F.col("pickup_zone").alias("zone_id"), F.col("dropoff_zone").alias("to_zone"))
             .agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount")))
    return pairs.join(zone_ids, "zone_id", "left_semi").join(zone_ids.withColumnRenamed("zone_id", "to_zone"), "to_zone", "left_semi")


def _kept(rows: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def discounted_values(zones: DataFrame, moves: DataFrame, discount: float = LATER_FARES, tolerance: float = 1e-9) -> DataFrame:
    """Solve value = reward + discount * (mean value of the zones that trips lead to).

    Args:
        zones: zone_id and reward.
        moves: zone_id, to_zone and share; the shares of a zone sum to 1, or it has none.

    Returns:
        zone_id and value. The largest error is at most ``tolerance`` of the largest value.

    Each round applies the equation a few times, then takes the mix of these
    steps with the least residual. Only sums of products of the steps, a few
    dozen numbers, come to Spark's driver. A residual r proves an error of at
    most r / (1 - discount), so the loop ends with a known accuracy.
    """
    steps = [f"x{i}" for i in range(STEPS + 1)]
    state = zones.select("zone_id", "reward", F.col("reward").alias("x0"))
    for _ in range(MAX_ROUNDS):
        for before, after in zip(steps, steps[1:]):
            ahead = (moves.join(state.select(F.col("zone_id").alias("to_zone"), before), "to_zone")
                     .groupBy("zone_id").agg(F.sum(F.col("share") * F.col(before)).alias("ahead")))
            state = state.join(ahead, "zone_id", "left").withColumn(
                after, F.col("reward") + discount * F.coalesce("ahead", F.lit(0.0))).drop("ahead")
        state = _kept(state, "zone-values")
        change = [F.col(b) - F.col(a) for a, b in zip(steps, steps[1:])]
        last, size, *products = state.agg(
            F.max(F.abs(change[-1])), F.max(F.abs(steps[-1])), *[F.sum(a * b) for a in change for b in change]).first()
        if last is None or last * discount / (1 - discount) <= tolerance * size:
            return state.select("zone_id", F.col(steps[-1]).alias("value"))
        gram = np.array(products).reshape(STEPS, STEPS)
        mix = np.linalg.lstsq(gram / gram.max(), np.ones(STEPS), rcond=1e-14)[0]
        mix = mix / mix.sum() if np.isfinite(mix).all() and abs(mix.sum()) > 1e-9 * np.abs(mix).sum() else np.eye(STEPS)[-1]
        state = state.select("zone_id", "reward", sum(float(m) * F.col(x) for m, x in zip(mix, steps[1:])).alias("x0"))
    raise ArithmeticError(f"zone values did not settle within {MAX_ROUNDS} rounds")


def zone_position_value(spark: SparkSession, folder: str, discount: float = LATER_FARES) -> DataFrame:
    """What a pickup in each listed zone is worth, counting the fares that follow; zones without trips are worth 0."""
    zone_ids = tables.zones(spark, folder).select("zone_id")
    pairs = _kept(zone_moves(tables.trips(spark, folder), zone_ids), "zone-moves")
    starts = pairs.groupBy("zone_id").agg(F.sum("n").alias("n_trips"), (F.sum("amount") / F.sum("n")).alias("avg_amount"))
    zones = _kept(zone_ids.join(starts, "zone_id", "left").select(
        "zone_id", F.coalesce("n_trips", F.lit(0)).alias("n_trips"), "avg_amount"), "zone-starts")
    moves = _kept(pairs.join(starts, "zone_id").select("zone_id", "to_zone", (F.col("n") / F.col("n_trips")).alias("share")), "zone-shares")
    values = discounted_values(zones.select("zone_id", F.coalesce("avg_amount", F.lit(0.0)).alias("reward")), moves, discount)
    return zones.join(values, "zone_id").select("zone_id", "n_trips", "avg_amount", "value")
