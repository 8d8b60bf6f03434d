import math
from statistics import NormalDist

import duckdb
import numpy as np
import pytest

from fareflow.operators.hypothesis import shapiro_from_sums, shapiro_wilk_test, spearman_test
from fareflow.plans import statistics as st
from fareflow.sources.tables import table_path


def brute_shapiro(x):
    """Direct Royston W from sorted values (for comparison)."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    s = float(m @ m)
    d = x - x.mean()
    w, p = shapiro_from_sums(n, 0.0, d[0], d[1], d[-2], d[-1], float(d @ d), float(m @ d), s)
    return w, p


def brute_spearman(x, y):
    def midrank(v):
        order = np.argsort(v, kind="mergesort")
        ranks = np.empty(len(v))
        sv = v[order]
        i = 0
        while i < len(v):
            j = i
            while j + 1 < len(v) and sv[j + 1] == sv[i]:
                j += 1
            ranks[order[i:j + 1]] = (i + j) / 2 + 1
            i = j + 1
        return ranks
    return float(np.corrcoef(midrank(np.asarray(x)), midrank(np.asarray(y)))[0, 1])


def test_shapiro_known_answer(spark):
    vals = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = shapiro_wilk_test(df, "x").collect()[0]
    assert r.n == 11 and r.statistic == pytest.approx(0.788815, abs=1e-6)
    assert r.p_value == pytest.approx(0.006704, abs=1e-6) and r.is_normal is False


def test_spearman_known_answer(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 6.0), (3.0, 7.0), (4.0, 8.0), (5.0, 7.0)], "x double, y double")
    r = spearman_test(df, "x", "y").collect()[0]
    assert r.statistic == pytest.approx(0.820783, abs=1e-6)
    assert r.p_value == pytest.approx(0.088587, abs=1e-6) and r.is_dependent is False


def test_degenerate_inputs_give_nulls(spark):
    const = spark.createDataFrame([(1.0, 2.0)] * 5, "x double, y double")
    two = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    for df in (const, two):
        r = shapiro_wilk_test(df, "x").collect()[0]
        assert r.statistic is None and r.p_value is None and r.is_normal is None
        r = spearman_test(df, "x", "y").collect()[0]
        assert r.statistic is None and r.p_value is None


def test_no_values_and_constant_groups(spark, tmp_path, sf_small):
    none = spark.createDataFrame([(None, 1.0)], "x double, y double")
    assert tuple(shapiro_wilk_test(none, "x").first()) == (0, None, None, None, None)
    assert tuple(spearman_test(none, "x", "y").first()) == (0, None, None, None)
    rows = [(1, 17.3)] * 7 + [(2, v) for v in (3.1, 4.7, 5.2, 9.9)]
    out = {r.g: r for r in shapiro_wilk_test(spark.createDataFrame(rows, "g int, x double"), "x", ["g"]).collect()}
    assert tuple(out[1]) == (1, 7, None, None, None, None) and out[2].statistic is not None
    spark.read.parquet(table_path(sf_small, "cab_trips")).limit(0).write.parquet(table_path(str(tmp_path), "cab_trips"))
    assert [(r.n, r.statistic) for r in st.spearman_matrix(spark, str(tmp_path)).collect()] == [(0, None)] * 6
    quantiles = st.fare_quantiles_approx(spark, str(tmp_path)).collect()
    assert [(r.p, r.value) for r in quantiles] == [(p, None) for p in st.QUANTILE_PROBS]


def test_small_n_and_ties(spark):
    rows = [(1.0,), (2.0,), (2.0,), (5.0,)]
    df = spark.createDataFrame(rows, "x double")
    w, p = brute_shapiro([r[0] for r in rows])
    r = shapiro_wilk_test(df, "x", n_buckets=3).collect()[0]
    assert r.statistic == pytest.approx(w, rel=1e-12) and r.p_value == pytest.approx(p, rel=1e-9)
    r3 = shapiro_wilk_test(spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "x double"), "x").collect()[0]
    assert 0.75 <= r3.statistic <= 1 and 0 <= r3.p_value <= 1


def _amounts(folder, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{table_path(folder, 'cab_trips')}')").fetchall()


def test_fare_normality_matches_brute_force(spark, odd_dir):
    x = [r[0] for r in _amounts(odd_dir, "total_amount") if r[0] is not None]
    w, p = brute_shapiro(x)
    r = st.fare_normality_test(spark, odd_dir).collect()[0]
    assert r.n == len(x) and r.statistic == pytest.approx(w, rel=1e-9)
    assert r.p_value == pytest.approx(p, rel=1e-6, abs=1e-12) and r.p_reliable is False


def test_normality_by_zone_and_chunked_ties(spark, odd_dir):
    rows = _amounts(odd_dir, "pickup_zone, total_amount")
    got = {r.pickup_zone: r for r in st.normality_by_zone(spark, odd_dir).collect()}
    zones = {z for z, a in rows if z is not None and a is not None}
    assert set(got) == zones
    for z in sorted(zones)[:4]:
        w, _ = brute_shapiro([a for zz, a in rows if zz == z and a is not None])
        assert got[z].statistic == pytest.approx(w, rel=1e-9)
    # Tiny chunks force many chunk rows per tied value: same W.
    from fareflow.operators.hypothesis import shapiro_sums
    t = spark.read.parquet(table_path(odd_dir, "cab_trips"))
    a = shapiro_sums(t, "total_amount", chunk=3).collect()[0]
    b = shapiro_sums(t, "total_amount", chunk=100000).collect()[0]
    assert a.smx == pytest.approx(b.smx, rel=1e-9) and a.s == pytest.approx(b.s, rel=1e-12)


def test_scale_and_shift_invariance(spark, odd_dir):
    t = spark.read.parquet(table_path(odd_dir, "cab_trips"))
    a = shapiro_wilk_test(t, "total_amount").collect()[0].statistic
    b = shapiro_wilk_test(t.selectExpr("total_amount * 3.5 + 100 AS total_amount"), "total_amount").collect()[0].statistic
    assert a == pytest.approx(b, rel=1e-9)


def test_spearman_matches_brute_force_and_is_symmetric(spark, odd_dir):
    rows = [r for r in _amounts(odd_dir, "total_amount, tip") if None not in r]
    rho = brute_spearman(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))
    r = st.fare_tip_spearman(spark, odd_dir).collect()[0]
    assert r.n == len(rows) and r.statistic == pytest.approx(rho, rel=1e-9)
    t = spark.read.parquet(table_path(odd_dir, "cab_trips"))
    s = spearman_test(t, "tip", "total_amount", n_buckets=7).collect()[0]
    assert s.statistic == pytest.approx(r.statistic, rel=1e-12) and s.p_value == pytest.approx(r.p_value, rel=1e-9)


def test_spearman_matrix(spark, odd_dir):
    got = {(r.col_a, r.col_b): r for r in st.spearman_matrix(spark, odd_dir).collect()}
    assert len(got) == 6
    rows = [r for r in _amounts(odd_dir, "duration_min, total_amount") if None not in r]
    rho = brute_spearman(np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float))
    assert got[("duration_min", "total_amount")].statistic == pytest.approx(rho, rel=1e-9)
    assert got[("duration_min", "total_amount")].n == len(rows)


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    x = np.sort([r[0] for r in _amounts(odd_dir, "total_amount") if r[0] is not None])
    n = len(x)
    for r in st.fare_quantiles_approx(spark, odd_dir).collect():
        assert r.value in set(x)
        assert np.sum(x < r.value) <= (r.p + 0.001) * n and np.sum(x <= r.value) >= (r.p - 0.001) * n


def test_deciles_and_distinct_drivers(spark, odd_dir):
    rows = _amounts(odd_dir, "driver_id, total_amount, pickup_zone")
    rev = {}
    for d, a, _ in rows:
        if d is not None and a is not None:
            rev[d] = rev.get(d, 0.0) + a
    v = np.sort(list(rev.values()))
    for r in st.driver_revenue_deciles_approx(spark, odd_dir).collect():
        assert np.sum(v < r.value * (1 - 1e-9)) <= (r.p + 0.01) * len(v)
        assert np.sum(v <= r.value * (1 + 1e-9)) >= (r.p - 0.01) * len(v)
    exact = {}
    for d, _, z in rows:
        if d is not None and z is not None:
            exact.setdefault(z, set()).add(d)
    got = {r.pickup_zone: r.approx_drivers for r in st.distinct_drivers_per_zone_approx(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for z, ds in exact.items():
        assert abs(got[z] - len(ds)) <= 0.05 * len(ds) and got[z] >= 1
