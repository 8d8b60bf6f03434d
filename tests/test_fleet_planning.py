"""Drift, position values and driver segments against NumPy, DuckDB and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.plans import drift, positions, segments
from fareflow.sources import tables
from tests.oracle import assert_same


def test_drift_matches_sql(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        assert_same(drift.trip_feed_drift(spark, folder), folder, drift.TRIP_FEED_DRIFT_SQL)


def test_drift_keeps_its_value_when_sides_swap(spark, odd_dir):
    trips = tables.trips(spark, odd_dir)
    a, b = trips.where("trip_id % 3 = 0"), trips.where("trip_id % 3 <> 0")
    there, back = ({r.attribute: r.distance for r in drift.attribute_drift(*s).collect()} for s in ((a, b), (b, a)))
    assert there == pytest.approx(back) and all(0 <= d <= 1 for d in there.values())
    none = drift.attribute_drift(a, b.limit(0)).collect()
    assert len(none) == 10 and all(r.distance is None and r.n_new == 0 and r.null_share_new is None for r in none)


def dense_values(zones, moves, rewards, discount=0.9):
    place = {z: i for i, z in enumerate(zones)}
    p = np.zeros((len(zones), len(zones)))
    for a, b, share in moves:
        p[place[a], place[b]] += share
    return np.linalg.solve(np.eye(len(zones)) - discount * p, np.array(rewards))


def test_zone_values_equal_a_dense_solution(spark, odd_dir):
    got = {r.zone_id: r for r in positions.zone_position_value(spark, odd_dir).collect()}
    zones = sorted(r.zone_id for r in tables.zones(spark, odd_dir).collect())
    assert sorted(got) == zones
    rows = tables.trips(spark, odd_dir).toPandas()
    rows = rows[rows.pickup_zone.isin(zones) & rows.dropoff_zone.isin(zones) & rows.total_amount.notna()]
    starts = rows.groupby("pickup_zone").total_amount.agg(["size", "mean"])
    moves = [(a, b, n / starts["size"][a]) for (a, b), n in rows.groupby(["pickup_zone", "dropoff_zone"]).size().items()]
    want = dense_values(zones, moves, [starts["mean"].get(z, 0.0) for z in zones])
    for z, value in zip(zones, want):
        assert got[z].value == pytest.approx(value, rel=1e-6) and got[z].n_trips == starts["size"].get(z, 0)


def test_zone_values_of_hard_chains(spark):
    # Made-up zones: a long ring that mixes slowly, a zone that trips enter but never leave, and one apart.
    ring = [(i, (i + 1) % 20, 1.0) for i in range(19)] + [(19, 0, 0.5), (19, 20, 0.5)]
    rewards = [float(i * i % 7 - 2) for i in range(20)] + [0.0, 0.0]
    zones = spark.createDataFrame(list(enumerate(rewards)), "zone_id int, reward double")
    found = positions.discounted_values(zones, spark.createDataFrame(ring, "zone_id int, to_zone int, share double"))
    want = dense_values(range(22), ring, rewards)
    assert [r.value for r in found.orderBy("zone_id").collect()] == pytest.approx(list(want), rel=1e-6, abs=1e-8)


@pytest.fixture(scope="module")
def grouped(spark, sf_small):
    return segments.driver_segments(spark, sf_small).toPandas()


def test_drivers_are_nearest_to_their_own_segment(grouped):
    x = np.column_stack([np.log(grouped.n_trips), *[grouped[c] for c in segments.MEASURES]])
    x = (x - x.mean(0)) / x.std(0)
    means = np.array([x[grouped.segment == s].mean(0) for s in range(4)])
    away = np.linalg.norm(x[:, None] - means, axis=2)
    assert (away[np.arange(len(x)), grouped.segment] <= away.min(1) + 1e-4).all()


def test_segments_do_not_depend_on_layout(spark, grouped, sf_small):
    rows = segments.driver_measures(tables.trips(spark, sf_small).repartition(7, "tip"))
    measures = {f"_{c}": F.col(c) for c in segments.MEASURES} | {"_n_trips": F.log("n_trips")}
    again = segments.cluster(segments.scaled(rows, measures).cache(), list(measures), "driver_id", 4, 10).toPandas()
    assert again.set_index("driver_id").segment.sort_index().equals(grouped.set_index("driver_id").segment.sort_index())


def test_few_drivers(spark):
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, 9)], "id long, x long")
    found = {r.id: r.segment for r in segments.cluster(rows, ["x"], "id", 4, 1).collect()}
    assert found[1] == found[2] != found[3]
    assert segments.cluster(rows.limit(0), ["x"], "id", 4, 1).count() == 0
