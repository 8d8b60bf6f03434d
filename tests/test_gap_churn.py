"""The adjusted gender gap and the risk of losing drivers, against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from fareflow.plans import churn, gender_gap
from fareflow.sources import tables


def test_adjusted_gap_equals_numpy(spark, odd_dir):
    t = tables.trips(spark, odd_dir).toPandas()
    t["f"] = t.gender.str.strip().str.upper()
    t = t[t.f.isin(["F", "M"])].dropna(subset=["driver_id", "duration_min", "total_amount"])
    f, y = (t.f == "F").to_numpy(float), t.total_amount.to_numpy()
    codes = [t.pickup_zone, t.dropoff_zone, t.pickup_time.str.strip().str.lower(), pd.to_datetime(t.trip_date).dt.dayofweek]
    others = np.hstack([np.ones((len(t), 1)), t[["duration_min"]].to_numpy(float),
                        *[pd.get_dummies(c.astype(object).where(c.notna(), "none").astype(str)).to_numpy(float) for c in codes]])
    full = np.column_stack([f, others])
    weights = np.linalg.lstsq(full, y, rcond=None)[0]
    r = f - others @ np.linalg.lstsq(others, f, rcond=None)[0]
    pulls = pd.Series(r * (y - full @ weights)).groupby(t.driver_id.to_numpy()).sum()
    error = math.sqrt((pulls ** 2).sum()) / (r ** 2).sum()
    got = gender_gap.gender_gap_adjusted(spark, odd_dir).first()
    assert (got.n_trips, got.n_drivers) == (len(t), t.driver_id.nunique())
    want = [y[f == 1].mean() - y[f == 0].mean(), weights[0], error, math.erfc(abs(weights[0] / error) / math.sqrt(2))]
    assert list(got)[2:] == pytest.approx(want, rel=1e-6)


def test_gap_without_comparable_trips(spark, odd_dir):
    trips = tables.trips(spark, odd_dir)
    assert tuple(gender_gap.adjusted_gap(trips.limit(0)).first()) == (0, 0, None, None, None, None)
    one = gender_gap.adjusted_gap(trips.where("gender = 'F'")).first()
    assert one.n_trips > 0 and one.raw_gap is None and one.adjusted_gap is None
    # Gender follows from the zone, so like trips of the other gender do not exist.
    split = gender_gap.adjusted_gap(trips.where("(gender = 'F' AND pickup_zone = 1) OR (gender = 'M' AND pickup_zone = 2)")).first()
    assert split.raw_gap is not None and tuple(split)[3:] == (None, None, None)


def test_churn_risk_minimises_the_penalised_loss(spark, sf_small):
    cases = churn.driver_months(tables.trips(spark, sf_small)).toPandas()
    train = cases[(cases.month > cases.month.min()) & (cases.month < cases.month.max())]
    design = lambda c: np.column_stack([np.ones(len(c)), c[churn.MEASURES].to_numpy()])
    x, y, w = design(train), train.gone.to_numpy(), np.zeros(4)
    penalty = np.diag([0.0, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    last = cases[cases.month == cases.month.max()].set_index("driver_id")
    want = dict(zip(last.index, 1 / (1 + np.exp(-design(last) @ w))))
    got = {r.driver_id: r.risk for r in churn.driver_churn_risk(spark, sf_small).collect()}
    assert got.keys() == want.keys() and 0 < y.mean() < 1
    assert max(abs(got[d] - want[d]) for d in want) < 1e-6


def test_driver_months_and_short_histories(spark):
    make = lambda rows: spark.createDataFrame(rows, "driver_id long, trip_date string").selectExpr("driver_id", "DATE(trip_date) AS trip_date")
    rows = [(1, "2023-12-31"), (1, "2024-01-30"), (1, "2024-01-02"), (1, "2024-03-01"), (2, "2024-01-31"), (None, "2024-01-01"), (3, None)]
    got = {(r.driver_id, r.month - 2024 * 12): (r.n_trips, r.idle_days, round(math.expm1(r.trips_before)), r.gone) for r in churn.driver_months(make(rows)).collect()}
    assert got == {(1, 0): (1, 0, 0, 0.0), (1, 1): (2, 1, 1, 1.0), (1, 3): (1, 30, 0, 1.0), (2, 1): (1, 0, 0, 1.0)}
    assert [tuple(r) for r in churn.churn_risk(make(rows)).collect()] == [(1, 1, 30, 1.0)]
    assert [r.risk for r in churn.churn_risk(make(rows[:2])).collect()] == [None]
    assert churn.churn_risk(make([])).count() == 0
