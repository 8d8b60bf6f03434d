import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareflow.operators.joins import bounded_broadcast
from fareflow.operators.pivot import round_half_even
from fareflow.operators.ranks import mid_ranks
from fareflow.session import checkpoint_root, scratch_path

rows_strategy = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None])),
                         min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(values=st.lists(st.integers(-3, 3), min_size=1, max_size=30), buckets=st.integers(1, 6))
def test_mid_ranks_any_buckets(spark, values, buckets):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = {r.x: r.rank for r in mid_ranks(df, "x", n_buckets=buckets).collect()}
    for v in set(values):
        below = sum(1 for u in values if u < v)
        ties = sum(1 for u in values if u == v)
        assert got[float(v)] == below + (ties + 1) / 2


def test_round_half_even_cents(spark):
    df = spark.createDataFrame([(0.545,), (0.575,), (1.015,), (2.5,), (-0.125,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"))).collect()]
    assert got == [0.55, 0.57, 1.01, 2.5, -0.12]


def test_bounded_broadcast_checks_size(spark, capsys):
    # Within the bound the dimension carries a broadcast hint; beyond it, none.
    bounded_broadcast(spark.range(5), 10).explain(extended=True)
    assert "broadcast" in capsys.readouterr().out.lower()
    bounded_broadcast(spark.range(50), 10).explain(extended=True)
    assert "broadcast" not in capsys.readouterr().out.lower()


def test_scratch_paths_live_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def _nulls_first_key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2),
                               st.one_of(st.none(), st.integers(-2, 2)),
                               st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                     min_size=1, max_size=30))
def test_latest_per_key_matches_sorting(spark, rows):
    from fareflow.operators.latest import latest_per_key
    df = spark.createDataFrame(rows, "k int, t int, a int, b string")
    got = {r.k: tuple(r) for r in latest_per_key(df, "k", ["t"], count_as="n").collect()}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        # Greatest t, then the last row when the other columns are sorted ascending, nulls first.
        best = max(mine, key=lambda r: _nulls_first_key(r[1:]))
        assert got[k] == best + (len(mine),)
