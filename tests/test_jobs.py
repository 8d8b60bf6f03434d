from fareflow.jobs import trip_history
from fareflow.plans import history, register


def test_trip_history_job_is_idempotent(spark, odd_dir, tmp_path):
    table = str(tmp_path / "trips_current")
    want = history.trip_fix_merge(spark, odd_dir)
    trip_history.main(["--tables", odd_dir, "--table", table])
    first = sorted(spark.read.parquet(f"{table}/trips").select(*want.columns).collect(), key=str)
    trip_history.main(["--tables", odd_dir, "--table", table])
    second = spark.read.parquet(f"{table}/trips").select(*want.columns)
    assert sorted(second.collect(), key=str) == first == sorted(want.collect(), key=str)
    assert spark.read.parquet(f"{table}/orphans").count() == history.trip_fix_orphans(spark, odd_dir).count() > 0


def test_fix_merge_is_idempotent(spark, odd_dir):
    from fareflow.operators.latest import apply_fixes
    from fareflow.sources import tables
    once = history.trip_fix_merge(spark, odd_dir)
    fixes = tables.trip_fixes(spark, odd_dir)
    twice = apply_fixes(once.drop("n_fixes", "last_fixed_at"), fixes, with_counts=False)
    cols = twice.columns
    assert sorted(twice.collect()) == sorted(once.select(*cols).collect())


def test_as_of_laws(spark, odd_dir):
    import datetime as dt
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    full = history.trip_fix_merge(spark, odd_dir).drop("n_fixes", "last_fixed_at")
    assert sorted(history.trip_state_as_of(spark, odd_dir, late).collect()) == sorted(full.collect())


def test_enriched_and_register_writes(spark, odd_dir, tmp_path):
    out = str(tmp_path / "enriched")
    register.write_trip_enriched(spark, odd_dir, out)
    back = spark.read.parquet(out)
    assert back.count() == register.trip_enriched(spark, odd_dir).count()
    assert "trip_month" in back.columns
    months = {r.trip_month for r in back.select("trip_month").distinct().collect()}
    assert any(m and len(m) == 7 for m in months)
    reg = str(tmp_path / "register")
    register.write_clean_register(spark, odd_dir, reg)
    register.write_clean_register(spark, odd_dir, reg)
    assert spark.read.parquet(reg).count() == register.driver_register_clean(spark, odd_dir).count()


def test_write_deduplicated(spark, odd_dir, tmp_path):
    out = str(tmp_path / "dedup")
    history.write_deduplicated(spark, odd_dir, out)
    back = spark.read.parquet(out)
    want = history.trip_history_dedup(spark, odd_dir)
    assert back.count() == want.count() == back.select("trip_id").distinct().count()
