import pytest

from fareflow.plans import landing
from tests.oracle import assert_same

CASES = [
    (landing.trip_csv_scan, landing.TRIP_CSV_SCAN_SQL),
    (landing.trip_csv_quarantine, landing.TRIP_CSV_QUARANTINE_SQL),
    (landing.trip_csv_ingest, landing.TRIP_CSV_INGEST_SQL),
    (landing.trip_file_audit, landing.TRIP_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_quotes_go_before_spaces_in_scanned_numbers(spark):
    # Lines made up for the test.
    lines = [("f", 1, "header"), ("f", 2, '1," 5 "," M",1,2,1,2025-01-02," day",3,0,9'), ("f", 3, '2, "5",m,1,2,1,2025-01-02,NIGHT,3,0,9')]
    rows = spark.createDataFrame(lines, "file_name string, line_no int, line string").selectExpr(
        "*", "timestamp'2025-01-03' AS landed_at")
    scanned = {r.trip_id: r for r in landing.scan_lines(rows).collect()}
    assert (scanned[1].driver_id, scanned[1].gender, scanned[1].pickup_time) == (5, " M", " day") and scanned[2].driver_id is None
    valid = {r.trip_id: (r.gender, r.pickup_time) for r in landing._checked(rows).where("trip_id = 2 OR trip_id = 1").collect()}
    assert valid == {1: (None, None), 2: ("M", "Night")}
