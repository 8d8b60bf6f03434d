"""Fleet positioning: where cabs end up if they keep moving as trips move them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.session import checkpoint_root
from fareflow.sources import tables

DAMPING = 0.85
# Iterations between lineage cuts (and convergence checks) of the iterated vector.
CHECKPOINT_EVERY = 5


def transitions(trips: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Sparse (i, j, p): share of trips from listed zone i that end in listed zone j.

    Trips are counted per zone pair first (one partial aggregation), and only
    then restricted to pairs of listed zones. Zones without trips out have no rows.
    """
    ids = zone_ids.select("zone_id")
    moves = (trips.groupBy(F.col("pickup_zone").alias("i"), F.col("dropoff_zone").alias("j"))
             .agg(F.count(F.lit(1)).alias("n"))
             .join(ids.withColumnRenamed("zone_id", "i"), "i", "left_semi")
             .join(ids.withColumnRenamed("zone_id", "j"), "j", "left_semi"))
    out_n = Window.partitionBy("i")
    return moves.select("i", "j", (F.col("n") / F.sum("n").over(out_n)).alias("p"))


def stationary_shares(p: DataFrame, zone_ids: DataFrame, k: int, damping: float = DAMPING,
                      tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """The fixed point share(j) = (1 - d)/k + d * sum_i share(i) P(i, j), where a zone
    without trips out spreads its share evenly over all k zones.

    With uniform teleport, that chain's fixed point is the leaky chain's fixed
    point x = (1 - d)/k + d x P0 (zones without trips out keep nothing)
    rescaled to sum 1, so the iteration needs no global sum per step. Each
    step broadcasts the k-row vector into the sparse transitions (at most
    k * k + k rows, kept in one partition), which carry a zero-weight self
    edge per zone so every zone is present.

    The step is a contraction by ``d`` in L1, so the distance to the fixed
    point is at most d / (1 - d) times the last step's change. Every few
    steps the vector is checkpointed (cutting the plan) and that change is
    measured with one small aggregate; iteration stops once the bound is
    below ``tol``.
    """
    checkpoint_root(p.sparkSession)
    selfs = zone_ids.select(F.col("zone_id").alias("i"), F.col("zone_id").alias("j"), F.lit(0.0).alias("p"))
    edges = p.select("i", "j", "p").unionByName(selfs).coalesce(1).checkpoint()

    def step(v: DataFrame) -> DataFrame:
        c = (edges.join(F.broadcast(v), edges.i == v.zone_id).groupBy("j")
             .agg(F.sum(F.col("share") * F.col("p")).alias("c")))
        return c.select(F.col("j").alias("zone_id"),
                        (F.lit((1 - damping) / k) + F.lit(damping) * F.col("c")).alias("share"))

    v = zone_ids.select("zone_id", F.lit(1.0 / k).alias("share"))
    steps = 0
    while steps < max_iter:
        for _ in range(CHECKPOINT_EVERY - 1):
            v = step(v)
        prev = v.checkpoint()
        v = step(prev).checkpoint()
        steps += CHECKPOINT_EVERY
        change = (v.join(prev.withColumnRenamed("share", "_prev"), "zone_id")
                  .agg(F.sum(F.abs(F.col("share") - F.col("_prev")))).collect()[0][0])
        if damping / (1 - damping) * change < tol:
            break
    return v.select("zone_id", (F.col("share") / F.sum("share").over(Window.partitionBy())).alias("share"))


def zone_flow_stationary(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run share of cabs in each listed zone under the damped trip-transition chain."""
    zone_ids = tables.zones(spark, folder).select("zone_id")
    k = zone_ids.count()
    return stationary_shares(transitions(tables.trips(spark, folder), zone_ids), zone_ids, k)
