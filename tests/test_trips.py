"""Daily calendar, speed outliers and flows: reference SQL and answers worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.operators import trips
from trailscope.plans import analyses as an

JOBS = [
    (an.user_daily_activity_calendar, trips.USER_DAILY_ACTIVITY_CALENDAR_SQL),
    (an.trip_speed_outliers, trips.TRIP_SPEED_OUTLIERS_SQL),
    (an.origin_destination_flows, trips.ORIGIN_DESTINATION_FLOWS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, job, sql):
    root = data_dir("sf0.01")
    assert_same_rows(job(spark, root), duckdb_frame(root, sql), rel=1e-9, abs_tol=1e-7)


def test_hand_worked_trip(spark):
    # A walk along a meridian over midnight: one degree of latitude is 111.19 km; the last point has no valid latitude.
    at = dt.datetime(2010, 1, 1, 23, 0)
    times = [at, at + dt.timedelta(minutes=30), at + dt.timedelta(hours=2), at + dt.timedelta(hours=3)]
    lats = [0.0, 0.01, 1.01, 91.0]
    points = spark.createDataFrame(
        [(i, 1, lat, -0.01, t) for i, (lat, t) in enumerate(zip(lats, times))],
        "id long, activity_id long, lat double, lon double, date_time timestamp_ntz",
    )
    acts = spark.createDataFrame([(1, "000", "walk", times[0], times[-1])], "id long, user_id string, transportation_mode string, start_date_time timestamp_ntz, end_date_time timestamp_ntz")

    first, second = sorted(trips.user_daily_activity_calendar(acts, points).collect(), key=lambda r: r.activity_date)
    assert (first.n_activities, first.recorded_seconds) == (1, 7200) and first.total_km == pytest.approx(1.01 * 111.19, rel=1e-3)
    assert (second.n_activities, second.recorded_seconds) == (1, 3600)

    fast = trips.trip_speed_outliers(acts, points.where("id < 3")).collect()
    assert [(r.point_id, r.next_point_id, r.limit_kmh) for r in fast] == [(1, 2, 20.0)]
    assert fast[0].speed_kmh == pytest.approx(111.19 / 1.5, rel=1e-3)

    (flow,) = trips.origin_destination_flows(acts, points).collect()
    assert tuple(flow) == (0, -1, 20, -1, "walk", 1, 1, 10800.0)
