"""Spearman rank correlation and Shapiro-Wilk normality tests over distributed data.

Both reduce the rows to a few sums per group with Spark jobs and finish each
group's single row of sums with the exact scalar formulas (``mapInPandas``
over one row per group; no trip row reaches Python).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import normal
from fareflow.operators.ranks import DEFAULT_BUCKETS, mid_ranks, value_positions

ALPHA = 0.05
# Positions per chunk when summing normal scores over a run of tied values.
CHUNK = 4096
# Largest sample for which Royston's p-value is calibrated.
P_RELIABLE_MAX_N = 5000


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


# --------------------------------------------------------------------- Spearman

def spearman_sums(df: DataFrame, x: str, y: str, groups: list[str] | None = None,
                  n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: n and the centred rank sums Sxy, Sxx, Syy over complete pairs.

    Ranks are computed per column and joined back to the distinct (x, y)
    pairs, weighted by how often each pair occurs.
    """
    groups = list(groups or [])
    base = df.where(_finite(x) & _finite(y)).select(
        *groups, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    rx = mid_ranks(base, "_x", groups, n_buckets).withColumnRenamed("rank", "_rx")
    ry = mid_ranks(base, "_y", groups, n_buckets).withColumnRenamed("rank", "_ry").drop("n")
    pairs = base.groupBy(*groups, "_x", "_y").agg(F.count(F.lit(1)).alias("_w"))
    j = pairs.join(rx, groups + ["_x"]).join(ry, groups + ["_y"])
    centre = (F.col("n") + 1) / 2.0
    dx = F.col("_rx") - centre
    dy = F.col("_ry") - centre
    w = F.col("_w")
    return j.groupBy(*groups).agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"), F.sum(w * dx * dy).alias("sxy"),
        F.sum(w * dx * dx).alias("sxx"), F.sum(w * dy * dy).alias("syy"))


def _finish_spearman(groups: list[str]):
    def finish(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                n = int(r.n)
                rho = p = dep = None
                if n >= 3 and r.sxx > 0 and r.syy > 0:
                    rho = max(-1.0, min(1.0, r.sxy / math.sqrt(r.sxx * r.syy)))
                    p = normal.t_two_sided_p_from_r(rho, n)
                    dep = p <= ALPHA
                out.append({**{g: getattr(r, g) for g in groups}, "n": n, "statistic": rho,
                            "p_value": p, "is_dependent": dep})
            yield pd.DataFrame(out, columns=groups + ["n", "statistic", "p_value", "is_dependent"])
    return finish


def spearman_test(df: DataFrame, x: str, y: str, groups: list[str] | None = None,
                  n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Spearman's rho with a two-sided t-test of no correlation, per group.

    Null results when a group has fewer than 3 complete pairs or a constant column.
    """
    groups = list(groups or [])
    sums = spearman_sums(df, x, y, groups, n_buckets)
    schema_groups = [f"{g} {sums.schema[g].dataType.simpleString()}" for g in groups]
    schema = ", ".join(schema_groups + ["n bigint", "statistic double", "p_value double",
                                        "is_dependent boolean"])
    return sums.mapInPandas(_finish_spearman(groups), schema)


# ----------------------------------------------------------------- Shapiro-Wilk

# Royston (1992) corrections to the two most extreme coefficients, as
# polynomials in u = 1/sqrt(n), constant term first.
ROYSTON_AN = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
ROYSTON_AN1 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Normalising transform of W: mean and log-sd polynomials (constant first),
# in n for 4 <= n <= 11 and in ln(n) for n >= 12.
ROYSTON_SMALL_GAMMA = [-2.273, 0.459]
ROYSTON_SMALL_MU = [0.5440, -0.39978, 0.025054, -0.0006714]
ROYSTON_SMALL_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
ROYSTON_LARGE_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
ROYSTON_LARGE_SIGMA = [-0.4803, -0.082676, 0.0030302]


def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_sums(df: DataFrame, x: str, groups: list[str] | None = None,
                 n_buckets: int = DEFAULT_BUCKETS, chunk: int = CHUNK) -> DataFrame:
    """Per group: n, the centred sum of squares, the four extreme order statistics,
    sum(m_i * x_(i)) with x centred, and S = sum(m_i^2), where m_i are the normal
    scores of (i - 3/8)/(n + 1/4). Extremes and sums are shifted by the group mean
    (``_mean`` holds it).

    A run of equal values occupies consecutive positions; it is cut into
    chunks of at most ``chunk`` positions and the chunks are spread
    round-robin over the session's shuffle partitions before being expanded
    into one row per position. The normal score is then an ordinary
    (code-generated) column, and everything comes from one partially
    aggregated pass, with values shifted by an approximate median to keep the
    sums well conditioned; the exact centring is applied at the end.
    """
    groups = list(groups or [])
    base = df.where(_finite(x)).select(*groups, F.col(x).cast("double").alias("_v"))
    vp = value_positions(base, "_v", groups, n_buckets, with_centre=True)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (vp.select(*groups, (F.col("_v") - F.col("centre")).alias("_d"), "centre", "n", "start", "cnt",
                        F.explode(F.sequence(F.lit(0).cast("long"),
                                             F.floor((F.col("cnt") - 1) / chunk).cast("long"))).alias("_k"))
              .repartition(parts))
    lo = F.col("start") + 1 + F.col("_k") * chunk
    hi = F.least(F.col("start") + F.col("cnt"), F.col("start") + (F.col("_k") + 1) * chunk)
    positions = chunks.select(*groups, "_d", "centre", "n", F.explode(F.sequence(lo, hi)).alias("_i"))
    m = normal.probit((F.col("_i") - 0.375) / (F.col("n").cast("double") + 0.25))
    scored = positions.select(*groups, "_d", "centre", "n", "_i", m.alias("_m"))

    def at(pos):  # shifted value at 1-based position ``pos``
        return F.max(F.when(F.col("_i") == pos, F.col("_d")))

    d, mm = F.col("_d"), F.col("_m")
    sums = scored.groupBy(*groups).agg(
        F.max("n").alias("n"), F.max("centre").alias("_c"),
        F.sum(d).alias("_sx"), F.sum(d * d).alias("_sxx"),
        F.sum(mm * d).alias("_smx"), F.sum(mm).alias("_sm"), F.sum(mm * mm).alias("s"),
        at(F.lit(1)).alias("_x1"), at(F.lit(2)).alias("_x2"),
        at(F.col("n") - 1).alias("_xn1"), at(F.col("n")).alias("_xn"))
    shift = F.col("_sx") / F.col("n")  # group mean minus the centre
    return sums.select(
        *groups, "n", (F.col("_c") + shift).alias("_mean"),
        (F.col("_x1") - shift).alias("x1"), (F.col("_x2") - shift).alias("x2"),
        (F.col("_xn1") - shift).alias("xn1"), (F.col("_xn") - shift).alias("xn"),
        (F.col("_sxx") - F.col("_sx") * shift).alias("ss"),
        (F.col("_smx") - shift * F.col("_sm")).alias("smx"), "s")


def shapiro_from_sums(n: int, mean: float, x1: float, x2: float, xn1: float, xn: float,
                      ss: float, smx: float, s: float):
    """W and Royston's p-value from a group's sums; (None, None) when undefined.

    Equal values are told by their extremes, because rounding can leave them a tiny ``ss``.
    """
    if n is None or n < 3 or x1 == xn or not ss or ss <= 0:
        return None, None
    c1, c2, cn1, cn = x1 - mean, x2 - mean, xn1 - mean, xn - mean
    if n == 3:
        w = 0.5 * (cn - c1) ** 2 / ss
        w = min(max(w, 0.75), 1.0)
        p = (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(p, 0.0)
    u = 1.0 / math.sqrt(n)
    mn = normal.probit_scalar((n - 0.375) / (n + 0.25))
    mn1 = normal.probit_scalar((n - 1 - 0.375) / (n + 0.25))
    an = mn / math.sqrt(s) + _poly(ROYSTON_AN, u)
    if n > 5:
        an1 = mn1 / math.sqrt(s) + _poly(ROYSTON_AN1, u)
        phi = (s - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)
        # sum over the middle positions of m_i * x_i, then rescaled by 1/sqrt(phi)
        middle = smx - (mn * (cn - c1) + mn1 * (cn1 - c2))
        ax = middle / math.sqrt(phi) + an * (cn - c1) + an1 * (cn1 - c2)
    else:
        phi = (s - 2 * mn * mn) / (1 - 2 * an * an)
        middle = smx - mn * (cn - c1)
        ax = middle / math.sqrt(phi) + an * (cn - c1)
    w = min(ax * ax / ss, 1.0)
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = _poly(ROYSTON_SMALL_GAMMA, n)
        arg = gamma - math.log1p(-w)
        if arg <= 0:
            return w, 0.0
        y = -math.log(arg)
        mu = _poly(ROYSTON_SMALL_MU, n)
        sigma = math.exp(_poly(ROYSTON_SMALL_SIGMA, n))
    else:
        ln_n = math.log(n)
        y = math.log1p(-w)
        mu = _poly(ROYSTON_LARGE_MU, ln_n)
        sigma = math.exp(_poly(ROYSTON_LARGE_SIGMA, ln_n))
    return w, normal.normal_sf((y - mu) / sigma)


def _finish_shapiro(groups: list[str]):
    def finish(batches):
        cols = groups + ["n", "statistic", "p_value", "is_normal", "p_reliable"]
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                w, p = shapiro_from_sums(int(r.n), r.mean_, r.x1, r.x2, r.xn1, r.xn, r.ss, r.smx, r.s)
                ok = w is not None
                out.append({**{g: getattr(r, g) for g in groups}, "n": int(r.n), "statistic": w,
                            "p_value": p, "is_normal": (p > ALPHA) if ok else None,
                            "p_reliable": (int(r.n) <= P_RELIABLE_MAX_N) if ok else None})
            yield pd.DataFrame(out, columns=cols)
    return finish


def shapiro_wilk_test(df: DataFrame, x: str, groups: list[str] | None = None,
                      n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Shapiro-Wilk W (Royston 1992) and p-value of ``x`` per group.

    Null results when a group has fewer than 3 values or only equal ones.
    """
    groups = list(groups or [])
    sums = shapiro_sums(df, x, groups, n_buckets).withColumn("mean_", F.lit(0.0))
    schema_groups = [f"{g} {sums.schema[g].dataType.simpleString()}" for g in groups]
    schema = ", ".join(schema_groups + ["n bigint", "statistic double", "p_value double",
                                        "is_normal boolean", "p_reliable boolean"])
    ordered = sums.select(*groups, F.coalesce("n", F.lit(0)).alias("n"), "mean_", "x1", "x2", "xn1", "xn", "ss", "smx", "s")
    return ordered.mapInPandas(_finish_shapiro(groups), schema)
