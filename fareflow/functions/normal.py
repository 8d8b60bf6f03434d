"""Normal-distribution helpers: the quantile function as a Spark column expression
(so it runs inside the JVM over billions of positions) and scalar finishing
functions for one-row-per-group test results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wichura (1988), Algorithm AS 241 (PPND16): rational approximations of the
# normal quantile, accurate to about 1e-16. Coefficients of the numerator and
# denominator polynomials, highest power first, for the central region
# (|p - 0.5| <= 0.425), the intermediate tail (r <= 5) and the far tail.
AS241_CENTRAL_NUM = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
                     45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
                     133.14166789178437745, 3.387132872796366608]
AS241_CENTRAL_DEN = [5226.495278852545561, 28729.085735721942674, 39307.89580009271061,
                     21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
                     42.313330701600911252, 1.0]
AS241_MID_NUM = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
                 1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
                 4.6303378461565452959, 1.42343711074968357734]
AS241_MID_DEN = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
                 0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
                 2.05319162663775882187, 1.0]
AS241_TAIL_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
                  0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
                  5.4637849111641143699, 6.6579046435011037772]
AS241_TAIL_DEN = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
                  7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
                  0.59983220655588793769, 1.0]


def _horner(coefs: list[float], r):
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * r + F.lit(c)
    return acc


def probit(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), as a column expression (AS 241)."""
    q = p - F.lit(0.5)
    rc = F.lit(0.180625) - q * q
    central = q * _horner(AS241_CENTRAL_NUM, rc) / _horner(AS241_CENTRAL_DEN, rc)
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    rm = r - F.lit(1.6)
    rt = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _horner(AS241_MID_NUM, rm) / _horner(AS241_MID_DEN, rm)).otherwise(
        _horner(AS241_TAIL_NUM, rt) / _horner(AS241_TAIL_DEN, rt))
    return F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))


def probit_scalar(p: float) -> float:
    """The same quantile for one Python float."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _horner_py(AS241_CENTRAL_NUM, r) / _horner_py(AS241_CENTRAL_DEN, r)
    r = math.sqrt(-math.log(p if q <= 0 else 1.0 - p))
    if r <= 5.0:
        x = _horner_py(AS241_MID_NUM, r - 1.6) / _horner_py(AS241_MID_DEN, r - 1.6)
    else:
        x = _horner_py(AS241_TAIL_NUM, r - 5.0) / _horner_py(AS241_TAIL_DEN, r - 5.0)
    return -x if q < 0 else x


def _horner_py(coefs: list[float], r: float) -> float:
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * r + c
    return acc


def normal_sf(z: float) -> float:
    """Upper tail probability 1 - Phi(z)."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p_from_r(r: float, n: int) -> float:
    """Two-sided p-value of a correlation ``r`` over ``n`` pairs (Student's t, n - 2 df)."""
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2
    return incomplete_beta(df / 2.0, 0.5, (1.0 - r * r))
