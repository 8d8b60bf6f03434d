"""The merged trip table: against its SQL, on hand-made ties, and as a job that reruns."""

import datetime as dt

from fareflow.jobs import trip_master
from fareflow.operators.months import replace_months
from fareflow.plans import master
from fareflow.sources.tables import LINE_COLUMNS, table_path
from tests.oracle import assert_same

TRIPS = ("trip_id long, driver_id long, gender string, pickup_zone int, dropoff_zone int, n_passengers int, trip_date date, "
         "pickup_time string, duration_min int, tip double, total_amount double, recorded_at timestamp")
FIXES = ("fix_id long, trip_id long, fixed_at timestamp, action string, tip double, total_amount double, pickup_zone int, "
         "dropoff_zone int, reason string")


def test_matches_sql(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        assert_same(master.trip_master_build(spark, folder), folder, master.TRIP_MASTER_BUILD_SQL)


def feeds(spark):
    """Made-up deliveries: ties between feeds, a cancel, and a fix of a trip that no one delivered."""
    at = lambda day: dt.datetime(2025, 1, day)
    row = lambda i, amount, day, gender=" m": (i, 7, gender, 1, 2, 1, dt.date(2025, 1, i), "NIGHT ", 5, None, amount, at(day))
    trips = spark.createDataFrame([row(1, 10.0, 9), row(1, 11.0, 9), row(2, 20.0, 9), row(3, 30.0, 2), row(4, 40.0, 2)], TRIPS)
    line = lambda i, amount: f"{i},7,M,1,2,1,2025-02-0{i},Day,5,,{amount}"
    lines = spark.createDataFrame([("a.csv", at(9), n, text) for n, text in enumerate(
        ["header", line(2, 21), line(3, 31), line(5, 51), "bad"], 1)], f"{LINE_COLUMNS[0]} string, landed_at timestamp, line_no int, line string")
    fixes = spark.createDataFrame([
        (1, 4, at(1), "cancel", None, None, None, None, None), (2, 5, at(1), "update", 2.0, None, None, None, None),
        (3, 99, at(1), "update", 2.0, None, None, None, None)], FIXES)
    return trips, lines, fixes


def test_latest_arrival_wins_and_files_win_ties(spark):
    got = {r.trip_id: (r.total_amount, r.source, r.pickup_time, r.gender, r.tip) for r in master.merge_feeds(*feeds(spark)).collect()}
    assert got == {1: (11.0, "history", "Night", "M", None), 2: (21.0, "file", "Day", "M", None),
                   3: (31.0, "file", "Day", "M", None), 5: (51.0, "file", "Day", "M", 2.0)}


def test_job_reruns_and_empties_lost_months(spark, tmp_path, odd_dir):
    paths = {}
    for name, rows in zip(("trips", "lines", "fixes"), feeds(spark)):
        paths[name] = str(tmp_path / name)
        rows.write.parquet(paths[name])
    out = str(tmp_path / "out")
    args = [x for name, path in paths.items() for x in (f"--{name}", path)] + ["--out", out]
    trip_master.main(args)
    first = sorted(spark.read.parquet(f"{out}/trips").collect())
    trip_master.main(args)
    assert sorted(spark.read.parquet(f"{out}/trips").collect()) == first and len(first) == 4
    assert {r.trip_month for r in first} == {"2025-01", "2025-02"}
    assert [(r.line, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("bad", "field_count")]
    assert [r.fix_id for r in spark.read.parquet(f"{out}/unknown_fixes").collect()] == [3]
    january = spark.read.parquet(paths["trips"]).where("trip_id = 1")
    replace_months(january, f"{out}/trips")
    assert {r.trip_month for r in spark.read.parquet(f"{out}/trips").collect()} == {"2025-01"}


def test_job_paths_may_be_the_fleet_tables(spark, odd_dir, tmp_path):
    out = str(tmp_path / "fleet")
    trip_master.main(["--trips", table_path(odd_dir, "cab_trips"), "--lines", table_path(odd_dir, "trip_files"),
                      "--fixes", table_path(odd_dir, "trip_fixes"), "--out", out])
    assert spark.read.parquet(f"{out}/trips").count() == master.trip_master_build(spark, odd_dir).count()
