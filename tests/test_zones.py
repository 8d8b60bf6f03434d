import pytest

from fareflow.plans import zones
from tests.oracle import assert_same

CASES = [
    (zones.zone_pair_trip_stats, zones.ZONE_PAIR_TRIP_STATS_SQL),
    (zones.zone_month_revenue, zones.ZONE_MONTH_REVENUE_SQL),
    (zones.revenue_segment_rollup, zones.REVENUE_SEGMENT_ROLLUP_SQL),
    (zones.tip_share_by_zone, zones.TIP_SHARE_BY_ZONE_SQL),
    (zones.fare_per_minute_by_zone, zones.FARE_PER_MINUTE_BY_ZONE_SQL),
    (zones.gender_gap_by_zone, zones.GENDER_GAP_BY_ZONE_SQL),
    (zones.top_zone_pairs, zones.TOP_ZONE_PAIRS_SQL),
    (zones.weekend_premium_by_zone, zones.WEEKEND_PREMIUM_BY_ZONE_SQL),
    (zones.named_zone_revenue, zones.NAMED_ZONE_REVENUE_SQL),
    (zones.district_revenue, zones.DISTRICT_REVENUE_SQL),
    (zones.unknown_zone_trips, zones.UNKNOWN_ZONE_TRIPS_SQL),
    (zones.top_drivers_per_zone, zones.TOP_DRIVERS_PER_ZONE_SQL),
    (zones.fare_outliers_by_zone, zones.FARE_OUTLIERS_BY_ZONE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_top_drivers_salted_equals_unsalted(spark, odd_dir):
    a = zones.top_drivers_per_zone(spark, odd_dir, salt_buckets=1)
    b = zones.top_drivers_per_zone(spark, odd_dir, salt_buckets=97)
    assert sorted(a.collect()) == sorted(b.collect())
