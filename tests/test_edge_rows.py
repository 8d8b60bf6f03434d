"""Eight made-up trips that pin down null keys, ties, empty segments and letter case."""

import datetime as dt

import pytest

from fareflow.plans import earnings, profile, tips, zones

ROWS = [
    (1, 1, "M", 1, 1, 1, dt.date(2024, 1, 6), "Night", 10, 1.0, 10.0),
    (2, 1, "M", 1, 1, 2, dt.date(2024, 1, 6), "Night", 20, 2.0, 20.0),
    (3, 1, "M", 2, 1, 1, dt.date(2024, 1, 7), "Night", 30, 3.0, 30.0),
    (4, 2, "F", 1, 2, 3, dt.date(2024, 2, 5), "Day", 15, None, 12.0),
    (5, 2, "F", 2, 2, 1, dt.date(2024, 2, 6), "Day", 25, 0.0, 24.0),
    (6, 3, "M", 3, 3, 4, dt.date(2024, 3, 1), "night", 5, None, 8.0),
    (7, 4, None, None, 1, 1, None, "Day", 12, 5.0, 16.0),
    (8, 5, "M", 2, None, 2, dt.date(2024, 3, 4), "Night", 18, 7.0, None),
]
SCHEMA = ("trip_id bigint, driver_id bigint, gender string, pickup_zone int, dropoff_zone int, "
          "n_passengers int, trip_date date, pickup_time string, duration_min int, tip double, "
          "total_amount double, recorded_at timestamp")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    ts = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    path = str(tmp_path_factory.mktemp("edge"))
    spark.createDataFrame([r + (ts,) for r in ROWS], SCHEMA).coalesce(1).write.parquet(f"{path}/cab_trips.parquet")
    return path


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_night_average_is_per_trip_and_case_sensitive(spark, folder):
    assert as_dict(earnings.night_avg_by_driver(spark, folder), "driver_id", "avg_amount") == {1: 20.0, 5: None}


def test_gender_groups_keep_null(spark, folder):
    assert as_dict(earnings.avg_amount_by_gender(spark, folder), "gender", "avg_amount") == {
        "F": 18.0, "M": 17.0, None: 16.0}


def test_null_date_is_a_weekday(spark, folder):
    assert as_dict(earnings.avg_amount_by_day_category(spark, folder), "day_category", "avg_amount") == {
        "Weekdays": 15.0, "Weekend": 20.0}
    days = [r.day_of_week for r in earnings.trip_day_category(spark, folder).orderBy("trip_id").collect()]
    assert days == [7, 7, 1, 2, 3, 6, None, 2]


def test_zone_ranking_includes_null_zone(spark, folder):
    got = [(r.pickup_zone, r.revenue, r.rank_no)
           for r in earnings.zone_revenue_ranking(spark, folder).orderBy("rank_no").collect()]
    assert got == [(2, 54.0, 1), (1, 42.0, 2), (None, 16.0, 3), (3, 8.0, 4)]


def test_top_zone_ties_and_empty_segments(spark, folder):
    got = {(r.gender, r.pickup_time): (r.pickup_zone, r.revenue)
           for r in earnings.top_zone_per_segment(spark, folder).collect()}
    assert got == {("M", "Night"): (1, 30.0), ("F", "Day"): (2, 24.0)}


def test_tip_matrices(spark, folder):
    mean = {(r.pickup_zone, r.dropoff_zone): r.mean_tip for r in tips.tip_pivot_mean(spark, folder).collect()}
    assert mean == {(1, 1): 1.5, (2, 1): 3.0, (2, 2): 0.0}
    count = {(r.pickup_zone, r.dropoff_zone): r.n_tips for r in tips.tip_pivot_count(spark, folder).collect()}
    assert count == {(1, 1): 2, (1, 2): 0, (2, 1): 1, (2, 2): 1, (3, 3): 0}


def test_profile_and_column_kinds(spark, folder):
    prof = {r.column_name: r.non_null for r in profile.trip_table_profile(spark, folder).collect()}
    assert [prof[c] for c in ["trip_id", "driver_id", "gender", "pickup_zone", "dropoff_zone", "n_passengers",
                              "trip_date", "pickup_time", "duration_min", "tip", "total_amount"]] == [
        8, 8, 7, 7, 7, 8, 7, 8, 8, 6, 7]
    t = spark.read.parquet(f"{folder}/cab_trips.parquet")
    assert profile.categorical_columns(t).columns == ["gender", "trip_date", "pickup_time"]
    assert "recorded_at" in profile.numerical_columns(t).columns
    months = [r.month for r in profile.trip_month_name(spark, folder).orderBy("trip_id").collect()]
    assert months == ["January"] * 3 + ["February"] * 2 + ["March", None, "March"]


def test_district_and_named_zone_without_trips(spark, folder, tmp_path):
    # Made-up zone list: zone 4 has no trips, and district "E" has no trips at all.
    spark.createDataFrame([(1, "A", "N", 2.0), (2, "B", "N", 4.0), (3, "C", "S", 1.0), (4, "D", "E", 1.0)],
                          "zone_id int, zone_name string, district string, area_km2 double") \
        .write.parquet(f"{folder}/cab_zones.parquet")
    named = {r.zone_id: (r.n_trips, r.revenue) for r in zones.named_zone_revenue(spark, folder).collect()}
    assert named == {1: (3, 42.0), 2: (3, 54.0), 3: (1, 8.0), 4: (0, None)}
    dist = {r.district: (r.n_zones, r.n_trips, r.revenue, r.avg_amount)
            for r in zones.district_revenue(spark, folder).collect()}
    assert dist == {"N": (2, 6, 96.0, 96.0 / 5), "S": (1, 1, 8.0, 8.0), "E": (1, 0, None, None)}
