import numpy as np
import duckdb
import pytest

from fareflow.plans import fleet, reports, scoring
from fareflow.plans.landing import TRIP_CSV_INGEST_SQL
from fareflow.sources.tables import table_path
from tests.oracle import duck_rows


def test_zone_flow_stationary_matches_dense_solve(spark, odd_dir):
    zones = [r[0] for r in duckdb.sql(f"SELECT zone_id FROM read_parquet('{table_path(odd_dir, 'cab_zones')}') ORDER BY 1").fetchall()]
    pairs = duckdb.sql(f"SELECT pickup_zone, dropoff_zone, count(*) FROM read_parquet('{table_path(odd_dir, 'cab_trips')}') GROUP BY ALL").fetchall()
    k = len(zones)
    idx = {z: i for i, z in enumerate(zones)}
    counts = np.zeros((k, k))
    for a, b, n in pairs:
        if a in idx and b in idx:
            counts[idx[a], idx[b]] += n
    P = np.where(counts.sum(1, keepdims=True) > 0, counts / np.maximum(counts.sum(1, keepdims=True), 1), 1.0 / k)
    # share = 0.15/k + 0.85 share P  <=>  share (I - 0.85 P) = 0.15/k
    want = np.linalg.solve((np.eye(k) - 0.85 * P).T, np.full(k, 0.15 / k))
    got = {r.zone_id: r.share for r in fleet.zone_flow_stationary(spark, odd_dir).collect()}
    assert sorted(got) == zones
    for z, i in idx.items():
        assert got[z] == pytest.approx(want[i], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_dangling_zone_spreads_evenly(spark):
    # Made-up transitions: zone 3 has no trips out.
    p = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5)], "i int, j int, p double")
    z = spark.createDataFrame([(1,), (2,), (3,)], "zone_id int")
    got = {r.zone_id: r.share for r in fleet.stationary_shares(p, z, 3).collect()}
    P = np.array([[0, 1, 0], [0.5, 0, 0.5], [1 / 3, 1 / 3, 1 / 3]])
    want = np.linalg.solve((np.eye(3) - 0.85 * P).T, np.full(3, 0.05))
    assert [got[i] for i in (1, 2, 3)] == pytest.approx(list(want), rel=1e-9)


def test_exploration_report(spark, odd_dir):
    rows = reports.exploration_report(spark, odd_dir).collect()
    sections = {r.section for r in rows}
    assert {"night_avg_by_driver", "zone_revenue_ranking", "tip_pivot_mean", "normality_total_amount",
            "spearman_total_amount_tip"} <= sections
    ranks = [r for r in rows if r.section == "zone_revenue_ranking" and r.metric == "rank_no"]
    assert sorted(r.value for r in ranks) == list(range(1, len(ranks) + 1))


def test_scoring_new_trips(spark, odd_dir):
    got = scoring.fare_scoring_new_trips(spark, odd_dir).collect()
    _, ingested = duck_rows(odd_dir, TRIP_CSV_INGEST_SQL)
    # trip_id, driver_id, gender, pz, dz, pax, date, time, duration, tip, total, file, landed
    usable = {r[0]: r[10] for r in ingested if None not in (r[1], r[3], r[4], r[5], r[8], r[9])}
    assert {r.trip_id for r in got} == set(usable)
    assert all(r.actual_amount == usable[r.trip_id] for r in got)
    assert all(np.isfinite(r.predicted_amount) for r in got)
