"""Each store analysis against its DuckDB reference query, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.operators import activity_stats as acts
from trailscope.operators import movement as mv
from trailscope.operators import points as pts
from trailscope.operators import quality as qa
from trailscope.operators import segments as seg
from trailscope.plans import analyses as an
from trailscope.plans.named import run_named_analysis
from trailscope.sources import store as st

CASES = [
    (an.table_counts, st.TABLE_COUNTS_SQL),
    (an.scan_table, st.SCAN_TABLE_SQL),
    (an.activities_per_user, acts.ACTIVITIES_PER_USER_SQL),
    (an.top_users_by_activities, acts.TOP_USERS_BY_ACTIVITIES_SQL),
    (an.users_by_mode, acts.USERS_BY_MODE_SQL),
    (an.top_users_by_mode_variety, acts.TOP_USERS_BY_MODE_VARIETY_SQL),
    (an.duplicate_activities, acts.DUPLICATE_ACTIVITIES_SQL),
    (an.overnight_user_count, acts.OVERNIGHT_USER_COUNT_SQL),
    (an.overnight_activities, acts.OVERNIGHT_ACTIVITIES_SQL),
    (an.most_used_mode_per_user, acts.MOST_USED_MODE_PER_USER_SQL),
    (an.mode_usage_summary, acts.MODE_USAGE_SUMMARY_SQL),
    (an.points_per_user, pts.POINTS_PER_USER_SQL),
    (an.points_per_user_stats, pts.POINTS_PER_USER_STATS_SQL),
    (an.points_per_activity_stats, pts.POINTS_PER_ACTIVITY_STATS_SQL),
    (an.invalid_altitude_share, pts.INVALID_ALTITUDE_SHARE_SQL),
    (an.users_without_points, pts.USERS_WITHOUT_POINTS_SQL),
    (an.track_segments, seg.TRACK_SEGMENTS_SQL),
    (an.daily_distance_by_user_mode, mv.DAILY_DISTANCE_BY_USER_MODE_SQL),
    (an.longest_daily_distance_by_mode, mv.LONGEST_DAILY_DISTANCE_BY_MODE_SQL),
    (an.user_distance_totals, mv.USER_DISTANCE_TOTALS_SQL),
    (an.top_users_by_distance, mv.TOP_USERS_BY_DISTANCE_SQL),
    (an.mode_distance_totals, mv.MODE_DISTANCE_TOTALS_SQL),
    (an.average_speed_by_mode, mv.AVERAGE_SPEED_BY_MODE_SQL),
    (an.altitude_gain_per_user, mv.ALTITUDE_GAIN_PER_USER_SQL),
    (an.top_altitude_gain, mv.TOP_ALTITUDE_GAIN_SQL),
    (an.recording_gaps, mv.RECORDING_GAPS_SQL),
    (an.invalid_activities, mv.INVALID_ACTIVITIES_SQL),
    (an.invalid_activities_per_user, mv.INVALID_ACTIVITIES_PER_USER_SQL),
    (an.activity_summary, mv.ACTIVITY_SUMMARY_SQL),
    (an.check_constraints, qa.CHECK_CONSTRAINTS_SQL),
    (an.out_of_range_points, qa.OUT_OF_RANGE_POINTS_SQL),
    (an.backward_time_steps, qa.BACKWARD_TIME_STEPS_SQL),
    (an.activity_bounds_mismatch, qa.ACTIVITY_BOUNDS_MISMATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duckdb_frame(root, sql), rel=1e-9, abs_tol=1e-7)


def test_named_dispatch_equals_direct_call(spark):
    root = data_dir("sf0.01")
    assert_same_rows(run_named_analysis(spark, root, "top_users_by_activities", n=5),
                     an.top_users_by_activities(spark, root, n=5).toPandas())
    assert_same_rows(run_named_analysis(spark, root, "recording_gaps", minutes=10),
                     an.recording_gaps(spark, root, minutes=10).toPandas())
    with pytest.raises(ValueError):
        run_named_analysis(spark, root, "no_such_analysis")
