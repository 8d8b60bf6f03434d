import math

import pandas as pd
import pytest

from fareflow.operators.pivot import AGGREGATES, pivot_long, pivot_wide


@pytest.fixture(scope="module")
def cells(spark):
    # Made-up trips: null keys, an all-null pair, zero tips and repeated values.
    rows = [(1, 1, 1.0), (1, 1, 2.0), (2, 1, 3.0), (1, 2, None), (2, 2, 0.0), (3, 3, None),
            (None, 1, 5.0), (2, None, 7.0), (2, 1, 3.0), (2, 2, 4.5), (1, 1, 2.0)]
    return spark.createDataFrame(rows, "pickup_zone int, dropoff_zone int, tip double"), rows


PANDAS = {"mean": "mean", "count": "count", "sum": "sum", "min": "min", "max": "max",
          "median": "median", "std": "std", "var": "var", "nunique": "nunique"}


@pytest.mark.parametrize("agg", sorted(AGGREGATES))
def test_pivot_matches_pandas(cells, agg):
    df, rows = cells
    pdf = pd.DataFrame(rows, columns=["pickup_zone", "dropoff_zone", "tip"])
    want = pdf.pivot_table(index="pickup_zone", columns="dropoff_zone", values="tip", aggfunc=PANDAS[agg])
    want_cells = {(int(i), int(j)): v for (i, j), v in want.stack().items() if not pd.isna(v)}
    got = {(r.pickup_zone, r.dropoff_zone): r.value
           for r in pivot_long(df, "pickup_zone", "dropoff_zone", "tip", agg, out="value").collect()}
    if agg == "count":
        # A pair whose tips are all null counts 0 here; pandas gives no cell for pairs without values.
        got = {k: v for k, v in got.items() if v}
        want_cells = {k: v for k, v in want_cells.items() if v}
    if agg == "sum":
        want_cells = {k: v for k, v in want_cells.items() if pdf[(pdf.pickup_zone == k[0]) & (pdf.dropoff_zone == k[1])].tip.notna().any()}
    assert set(got) == set(want_cells)
    for k, v in want_cells.items():
        assert math.isclose(got[k], float(v), rel_tol=1e-12, abs_tol=1e-12)


def test_unknown_aggregate_is_rejected(cells):
    with pytest.raises(ValueError, match="unsupported"):
        pivot_long(cells[0], "pickup_zone", "dropoff_zone", "tip", "mode")


def test_wide_form(cells):
    long = pivot_long(cells[0], "pickup_zone", "dropoff_zone", "tip", "count", out="n", keep_empty=True)
    wide = pivot_wide(long, "pickup_zone", "dropoff_zone", "n", [1, 2, 3]).collect()
    assert [r.pickup_zone for r in wide] == [1, 2, 3]
    row1 = wide[0].asDict()
    assert row1["1"] == 3 and row1["2"] == 0 and row1["3"] is None
