import pytest

from fareflow.plans import history, tips
from tests.oracle import assert_same

CASES = [
    (tips.tip_pivot_mean, tips.TIP_PIVOT_MEAN_SQL),
    (tips.tip_pivot_count, tips.TIP_PIVOT_COUNT_SQL),
    (tips.tip_pivot_median, tips.TIP_PIVOT_MEDIAN_SQL),
    (tips.tip_pivot_stats, tips.TIP_PIVOT_STATS_SQL),
    (history.trip_history_dedup, history.TRIP_HISTORY_DEDUP_SQL),
    (history.trip_fix_merge, history.TRIP_FIX_MERGE_SQL),
    (history.trip_state_as_of, history.TRIP_STATE_AS_OF_SQL),
    (history.trip_fix_orphans, history.TRIP_FIX_ORPHANS_SQL),
    (history.fix_revenue_impact, history.FIX_REVENUE_IMPACT_SQL),
    (history.trip_duplicate_report, history.TRIP_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
