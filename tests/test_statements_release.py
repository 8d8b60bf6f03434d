"""Monthly statements and the public trip release: equal to their SQL, laws and writes."""

import datetime as dt

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from fareflow.plans import history, release, statements
from fareflow.sources import tables


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_statements_and_release_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(statements.driver_monthly_statements(spark, folder), folder, statements.DRIVER_MONTHLY_STATEMENTS_SQL)
    assert_same(release.trip_public_release(spark, folder), folder, release.TRIP_PUBLIC_RELEASE_SQL)


def test_months_of_a_driver_sum_to_the_corrected_table(spark, odd_dir):
    paid = {r[0]: r[1] for r in statements.driver_monthly_statements(spark, odd_dir).groupBy("driver_id").agg(F.sum("payable")).collect()}
    amount = F.sum(F.nanvl("total_amount", F.lit(0.0)))
    for driver, total in history.trip_fix_merge(spark, odd_dir).where("driver_id IS NOT NULL").groupBy("driver_id").agg(amount).collect():
        assert paid.get(driver, 0) == pytest.approx(total or 0, abs=1e-3)


def test_tasks_grow_in_number_not_in_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(statements, "ROWS_PER_TASK", 100)
    trips, fixes = tables.trips(spark, odd_dir), tables.trip_fixes(spark, odd_dir)
    months = statements.trip_months(trips, fixes)
    assert months.rdd.getNumPartitions() == 1 + (trips.count() + fixes.count()) // 100


def test_closed_months_stay_as_written(spark, odd_dir, tmp_path):
    out = str(tmp_path / "statements")
    trips, fixes = tables.trips(spark, odd_dir), tables.trip_fixes(spark, odd_dir)
    statements.write_statements(trips, fixes, out, dt.date(2024, 3, 15))
    early = sorted(spark.read.parquet(out).collect())
    assert early and max(r.month for r in early) <= "2024-02"
    statements.write_statements(trips.withColumn("total_amount", F.lit(1.0)), fixes, out, dt.date(2024, 5, 1))
    later = spark.read.parquet(out)
    assert sorted(later.where("month <= '2024-02'").collect()) == early
    assert later.where("month > '2024-02'").count() > 0


def test_release_report_counts_every_trip(spark, odd_dir, tmp_path):
    out = str(tmp_path / "open_data")
    trips = tables.trips(spark, odd_dir)
    levels = {r.level: r.n_trips for r in release.write_release(trips, out, k=3).collect()}
    assert sum(levels.values()) == trips.select("trip_id").distinct().count()
    assert spark.read.parquet(out).count() == sum(n for level, n in levels.items() if level)
