"""Stream tables fed batch by batch: days that close once, and a trip table whose buckets change alone."""

import datetime as dt
import os

from fareflow.functions.parsing import CSV_HEADER
from fareflow.plans import history
from fareflow.sources import tables
from fareflow.streaming import aggregates, corrections, ingest


def feed_trip(day: int, recorded: tuple[int, int], zone: int | None = 1, amount: float | None = 10.0):
    at = dt.datetime(2024, 1, recorded[0], recorded[1], tzinfo=dt.timezone.utc)
    return (1, 1, "F", zone, 2, 1, dt.date(2024, 1, day), "Day", 5, 1.0, amount, at)


def land(spark, rows, schema, folder, number):
    """Add one file to a watched folder; its age grows with each number, as in a feed that stood still for months."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.endswith(".parquet") and os.stat(path).st_mtime > 1_700_000_000:
            os.utime(path, (1_600_000_000 + number * 9_000_000,) * 2)


def test_each_day_is_published_once_after_its_allowance(spark, tmp_path):
    feed, out, progress = (str(tmp_path / n) for n in ("feed", "out", "progress"))
    waves = [
        [feed_trip(1, (1, 9)), feed_trip(2, (2, 9), amount=None), feed_trip(1, (3, 23), amount=5.0)],
        [feed_trip(1, (4, 0)), feed_trip(2, (4, 1), zone=3), feed_trip(30, (4, 2)), feed_trip(2, (4, 3), zone=None)],
        [feed_trip(2, (4, 5)), feed_trip(5, (5, 1))],
    ]
    published = []
    for number, rows in enumerate(waves):
        land(spark, rows, aggregates.TRIP_SCHEMA, feed, number)
        aggregates.start_zone_daily_revenue(spark, feed, out, progress).awaitTermination()
        published.append(sorted((r.trip_date.day, r.pickup_zone, r.n_trips, r.revenue, r.batch_id)
                                for r in aggregates.read_closed_days(spark, out).collect()))
    assert published == [[], [(1, 1, 2, 15.0, 1)], [(1, 1, 2, 15.0, 1), (2, 1, 2, 10.0, 2), (2, 3, 1, 10.0, 2)]]
    now = {(r.trip_date.day, r.pickup_zone): (r.n_trips, r.revenue) for r in aggregates.read_zone_daily_revenue(spark, out).collect()}
    assert now == {(1, 1): (2, 15.0), (2, 1): (2, 10.0), (2, 3): (1, 10.0), (5, 1): (1, 10.0), (30, 1): (1, 10.0)}


def test_replayed_batch_of_days_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    add = aggregates._close_days(out, 3)
    first, second = (spark.createDataFrame(rows, aggregates.TRIP_SCHEMA) for rows in (
        [feed_trip(1, (1, 9)), feed_trip(2, (2, 9))], [feed_trip(2, (4, 1)), feed_trip(4, (4, 2))]))
    for rows, batch_id in ((first, 0), (second, 1), (second, 1)):
        add(rows, batch_id)
    got = sorted((r.trip_date.day, r.n_trips) for r in aggregates.read_zone_daily_revenue(spark, out).collect())
    assert got == [(1, 1), (2, 2), (4, 1)]


def test_fix_batches_rewrite_only_their_buckets(spark, odd_dir, tmp_path):
    out = str(tmp_path / "table")
    trips = history.latest_deliveries(tables.trips(spark, odd_dir))
    fixes = tables.trip_fixes(spark, odd_dir)
    corrections.write_start(trips, out, n_buckets=8)
    merge = corrections._merge_batch(out)
    known = fixes.join(trips.select("trip_id"), "trip_id", "left_semi")
    one = known.where(f"trip_id = {known.agg({'trip_id': 'min'}).first()[0]}").select(*fixes.columns)
    merge(one, 0)
    assert sorted(corrections._versions(spark, out)[0].values()) == [-1] * 7 + [0]
    rest = fixes.exceptAll(one)
    late, early = rest.where("fix_id % 2 = 0"), rest.where("fix_id % 2 = 1")
    for rows, batch_id in ((late, 1), (late, 1), (early, 2), (early, 2)):
        merge(rows, batch_id)
    want = history.trip_fix_merge(spark, odd_dir)
    got = corrections.read_fix_merged(spark, out).select(*want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and want.count() > 0


def test_fix_batch_writes_only_corrected_trips(spark, tmp_path):
    out = str(tmp_path / "table")
    trip = feed_trip(1, (1, 9))
    # Made-up trips, and fixes of one of them in two batches.
    trips = spark.createDataFrame([(i, *trip[1:]) for i in range(500)], aggregates.TRIP_SCHEMA)
    corrections.write_start(trips, out, n_buckets=1)
    merge = corrections._merge_batch(out)
    for batch_id, amount in enumerate((20.0, 30.0)):
        fix = (batch_id, 7, trip[-1], "update", None, amount, None, None, "made up")
        merge(spark.createDataFrame([fix], corrections.FIX_SCHEMA), batch_id)
    assert sum(spark.read.parquet(f"{out}/{name}").where("batch_id >= 0").count() for name in os.listdir(out) if name != "versions") == 2
    got = corrections.read_fix_merged(spark, out)
    assert got.count() == 500 and [tuple(r) for r in got.where("n_fixes > 0").select("trip_id", "total_amount", "n_fixes").collect()] == [(7, 30.0, 2)]


def test_fixes_of_an_empty_trip_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "table")
    corrections.write_start(spark.createDataFrame([], aggregates.TRIP_SCHEMA), out)
    corrections._merge_batch(out)(tables.trip_fixes(spark, odd_dir), 0)
    assert corrections.read_fix_merged(spark, out).count() == 0


def test_ingest_batches_follow_bytes_not_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(12):
        # Made-up trips, one per file.
        (landing / f"trips_{i:02d}.csv").write_text(f"{CSV_HEADER}\n{i},7,F,1,2,1,2024-01-01,Day,5,0.50,9.00\n")
    size = (landing / "trips_00.csv").stat().st_size
    for name, limit, n_batches in (("whole", 1_000_000, 1), ("cut", 5 * size, 3)):
        out = str(tmp_path / name)
        ingest.start_trip_ingest(spark, str(landing), out, f"{out}-progress", bytes_per_batch=limit).awaitTermination()
        assert len([d for d in os.listdir(f"{out}/trips/deltas") if d.startswith("batch_id=")]) == n_batches
        assert sorted(r.trip_id for r in ingest.read_ingested(spark, out).collect()) == list(range(12))
