"""Ten hand-made points with answers worked out by hand (all values made up for the test).

The tables pin the tricky rules: a segment crossing midnight counts for the
earlier day, a step bridges a -777 altitude, 360 s is a long gap while 359 s
is not, ties rank by user id and mode, unlabelled repeats group together, and
the adjacent rule misses a real encounter that the meeting rule finds.
"""

from __future__ import annotations

import datetime as dt

import pytest

from trailscope.operators import activity_stats as acts
from trailscope.operators import movement as mv
from trailscope.operators import points as pts
from trailscope.operators import proximity as px
from trailscope.schema import ACTIVITY, GPS_USER, TRACK_POINT
from trailscope.sources.store import Store, table_counts


def t(day: int, hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2008, 10, day, hh, mm, ss)


@pytest.fixture(scope="module")
def store(spark):
    users = [("000", True), ("001", True), ("002", False), ("003", False)]
    activities = [
        (1, "000", "walk", t(23, 23, 58), t(24, 0, 10)),
        (2, "000", "bus", t(25, 8, 0), t(25, 8, 5, 59)),
        (3, "001", "walk", t(25, 8, 0, 10), t(25, 8, 0, 30)),
        (4, "002", None, t(26, 12, 0), t(26, 12, 0)),
        (5, "002", None, t(26, 12, 0), t(26, 12, 0)),
    ]
    points = [
        (1, 1, 40.0000, 116.0, 100, 0.0, t(23, 23, 58)),
        (2, 1, 40.0010, 116.0, -777, 0.0, t(23, 23, 59)),
        (3, 1, 40.0030, 116.0, 130, 0.0, t(24, 0, 4)),
        (4, 1, 40.0040, 116.0, 120, 0.0, t(24, 0, 10)),
        (5, 2, 40.0000, 116.0, 10, 0.0, t(25, 8, 0)),
        (6, 2, 40.0100, 116.0, 15, 0.0, t(25, 8, 5, 59)),
        (7, 3, 40.0002, 116.0, -777, 0.0, t(25, 8, 0, 10)),
        (8, 3, 40.0022, 116.0, -777, 0.0, t(25, 8, 0, 30)),
        (9, 4, 41.0000, 116.0, 50, 0.0, t(26, 12, 0)),
        (10, 5, 41.0000, 116.0, 50, 0.0, t(26, 12, 0)),
    ]
    return Store(
        spark.createDataFrame(users, GPS_USER),
        spark.createDataFrame(activities, ACTIVITY),
        spark.createDataFrame(points, TRACK_POINT),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_point_statistics(store):
    assert dict(rows(table_counts(store))) == {"gps_user": 4, "activity": 5, "track_point": 10}
    assert rows(pts.points_per_user_stats(store.activity, store.track_point)) == [(3.3333, 6, 2)]


def test_rankings_modes_and_repeats(store):
    a = store.activity
    assert rows(acts.top_users_by_activities(a)) == [(1, "000", 2), (2, "002", 2), (3, "001", 1)]
    assert rows(acts.users_by_mode(a)) == [("000",)]
    assert rows(acts.top_users_by_mode_variety(a)) == [(1, "000", 2), (2, "001", 1)]
    assert rows(acts.duplicate_activities(a)) == [("002", None, t(26, 12, 0), t(26, 12, 0), 2)]
    assert sorted(rows(acts.most_used_mode_per_user(a))) == [("000", "bus", 1), ("001", "walk", 1)]


def test_overnight(store):
    assert rows(acts.overnight_user_count(store.activity)) == [(1,)]
    assert rows(acts.overnight_activities(store.activity)) == [(1, "000", "walk", 720)]


def test_altitude_gain_bridges_invalid_points(store):
    assert sorted(rows(mv.altitude_gain_per_user(store.activity, store.track_point))) == [("000", 35), ("002", 0)]


def test_longest_daily_distance_counts_midnight_segment_for_earlier_day(store):
    got = {m: (u, round(km, 6)) for m, u, km in rows(mv.longest_daily_distance_by_mode(store.activity, store.track_point))}
    assert got == {"bus": ("000", 1.111947), "walk": ("000", 0.333584)}


def test_long_gap_is_360_seconds(store):
    assert rows(mv.invalid_activities_per_user(store.activity, store.track_point)) == [("000", 1)]
    gaps = rows(mv.recording_gaps(store.activity, store.track_point).select("point_id", "gap_seconds"))
    assert gaps == [(3, 360)]


def test_adjacent_rule_misses_what_the_meeting_rule_finds(store):
    assert rows(px.adjacent_proximity_user_count(store.activity, store.track_point)) == [(0,)]
    assert sorted(rows(px.proximity_users(store.activity, store.track_point))) == [("000",), ("001",)]
