import pytest

from fareflow.plans import earnings
from tests.oracle import assert_same

CASES = [
    (earnings.night_avg_by_driver, earnings.NIGHT_AVG_BY_DRIVER_SQL),
    (earnings.avg_amount_by_gender, earnings.AVG_AMOUNT_BY_GENDER_SQL),
    (earnings.avg_amount_by_day_category, earnings.AVG_AMOUNT_BY_DAY_CATEGORY_SQL),
    (earnings.trip_day_category, earnings.TRIP_DAY_CATEGORY_SQL),
    (earnings.driver_nightly_earnings, earnings.DRIVER_NIGHTLY_EARNINGS_SQL),
    (earnings.driver_earnings_summary, earnings.DRIVER_EARNINGS_SUMMARY_SQL),
    (earnings.day_of_week_earnings, earnings.DAY_OF_WEEK_EARNINGS_SQL),
    (earnings.monthly_revenue_trend, earnings.MONTHLY_REVENUE_TREND_SQL),
    (earnings.daily_kpis, earnings.DAILY_KPIS_SQL),
    (earnings.driver_monthly_retention, earnings.DRIVER_MONTHLY_RETENTION_SQL),
    (earnings.passenger_count_fares, earnings.PASSENGER_COUNT_FARES_SQL),
    (earnings.duration_band_fares, earnings.DURATION_BAND_FARES_SQL),
    (earnings.top_zone_per_segment, earnings.TOP_ZONE_PER_SEGMENT_SQL),
    (earnings.zone_revenue_ranking, earnings.ZONE_REVENUE_RANKING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
