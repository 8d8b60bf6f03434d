"""Forecasts and attribute errors against NumPy's least squares."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fareflow.plans import demand, importance
from fareflow.sources import tables


def test_forecast_equals_numpy_per_zone(spark, odd_dir):
    zones = sorted(r.zone_id for r in tables.zones(spark, odd_dir).collect())
    rows = tables.trips(spark, odd_dir).select("trip_id", "trip_date", "pickup_zone").distinct().toPandas()
    rows = rows[rows.trip_date.notna() & rows.pickup_zone.isin(zones)]
    days = pd.date_range(rows.trip_date.min(), rows.trip_date.max())
    design = lambda at, d: np.column_stack([np.ones(len(d)), at, *[(d.dayofweek == w).astype(float) for w in range(7)]])
    ahead = pd.date_range(days[-1] + pd.Timedelta(days=1), periods=28)
    got = demand.zone_demand_forecast(spark, odd_dir).toPandas().set_index(["zone_id", "forecast_date"]).sort_index()
    assert len(got) == 28 * len(zones)
    for z in zones:
        y = pd.to_datetime(rows[rows.pickup_zone == z].trip_date).value_counts().reindex(days, fill_value=0).to_numpy()
        x = design(np.arange(len(days)), days)
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        want = np.maximum(design(np.arange(len(days), len(days) + 28), ahead) @ fit, 0)
        assert got.loc[z].expected_trips.to_numpy() == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert got.loc[z].typical_error.iloc[0] == pytest.approx(np.sqrt(((y - x @ fit) ** 2).mean()), rel=1e-6, abs=1e-9)


def test_forecast_of_short_empty_and_quiet_histories(spark):
    zones = spark.createDataFrame([(1,), (2,)], "zone_id int")
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    make = lambda days: spark.createDataFrame([(1, day(i), 3) for i in days], "zone_id int, day date, n long")
    short = demand.forecast(make([0, 12]), zones).collect()
    assert len(short) == 56 and all(r.expected_trips is None and r.typical_error is None for r in short)
    assert min(r.forecast_date for r in short) == day(13)
    assert demand.forecast(make([]), zones).count() == 0
    steady = demand.forecast(make(range(20)), zones).collect()
    assert all(r.expected_trips == pytest.approx(3 if r.zone_id == 1 else 0, abs=1e-9) for r in steady)


def test_attribute_errors_equal_numpy(spark, odd_dir):
    rows = tables.trips(spark, odd_dir).toPandas().dropna(subset=[*importance.NUMBERS, importance.LABEL])
    rows["month"] = pd.to_datetime(rows.trip_date).dt.month
    y = rows.total_amount.to_numpy()

    def error(left_out):
        parts = [np.ones((len(rows), 1))]
        for c in importance.NUMBERS:
            x = rows[c].to_numpy(float)
            parts.append(((x - x.mean()) / (x.std() or 1))[:, None] if c != left_out else np.zeros((len(rows), 0)))
        parts += [pd.get_dummies(rows[c].astype("object").where(rows[c].notna(), "none")).to_numpy(float) for c in importance.CODES if c != left_out]
        x = np.hstack(parts)
        return ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).mean()

    got = {r.attribute: r for r in importance.fare_feature_importance(spark, odd_dir).collect()}
    assert sorted(got) == sorted(importance.NUMBERS + importance.CODES)
    for name, r in got.items():
        assert r.mse_full == pytest.approx(error(None), rel=1e-6) and r.mse_without == pytest.approx(error(name), rel=1e-6)
        assert r.error_ratio >= 1 - 1e-9


def test_attribute_errors_without_rows(spark):
    rows = spark.createDataFrame([], "x double, y double, c string")
    assert [tuple(r) for r in importance.attribute_errors(rows, ["x"], ["c"], "y").collect()] == [("x", None, None, None), ("c", None, None, None)]
