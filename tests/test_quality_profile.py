import pytest

from fareflow.plans import profile, quality, register
from tests.oracle import assert_same

CASES = [
    (quality.trip_validation_summary, quality.TRIP_VALIDATION_SUMMARY_SQL),
    (quality.trip_gender_conflicts, quality.TRIP_GENDER_CONFLICTS_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.driver_licence_conflicts, quality.DRIVER_LICENCE_CONFLICTS_SQL),
    (register.driver_register_clean, register.DRIVER_REGISTER_CLEAN_SQL),
    (register.trip_enriched, register.TRIP_ENRICHED_SQL),
    (profile.trip_table_profile, profile.TRIP_TABLE_PROFILE_SQL),
    (profile.trip_month_name, profile.TRIP_MONTH_NAME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_feature_kinds(spark, odd_dir):
    rows = profile.trip_feature_kinds(spark, odd_dir).collect()
    kinds = {r.column_name: r.kind for r in rows}
    assert [r.position for r in rows] == list(range(1, 13))
    assert "trip_date" not in kinds and rows[-1].column_name == "month"
    assert {c for c, k in kinds.items() if k == "categorical"} == {"gender", "pickup_time", "month"}


def test_drop_missing_column_fails(spark, odd_dir):
    with pytest.raises(ValueError, match="no_such"):
        profile.trip_feature_kinds(spark, odd_dir, drop="no_such")


def test_register_cleaning_is_idempotent(spark, odd_dir):
    once = register.driver_register_clean(spark, odd_dir)
    twice = register.clean_register(once)
    assert sorted(once.collect()) == sorted(twice.collect())
