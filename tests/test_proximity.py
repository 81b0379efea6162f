"""Proximity rules against brute-force DuckDB queries (global window, all-pairs time join)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.operators import proximity as px
from trailscope.plans import analyses as an
from trailscope.schema import ACTIVITY, TRACK_POINT

CASES = [
    (an.adjacent_proximity_points, px.ADJACENT_PROXIMITY_POINTS_SQL),
    (an.adjacent_proximity_user_count, px.ADJACENT_PROXIMITY_USER_COUNT_SQL),
    (an.proximity_users, px.PROXIMITY_USERS_SQL),
    (an.proximity_user_count, px.PROXIMITY_USER_COUNT_SQL),
    (an.proximity_pairs, px.PROXIMITY_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duckdb_frame(root, sql))


def _tables(spark, points):
    t0 = dt.datetime(2008, 10, 25, 8, 0, 0)
    acts = [(1, "000", None, t0, t0), (2, "001", None, t0, t0), (3, "002", None, t0, t0)]
    rows = [
        (pid, aid, lat, lon, 0, 0.0, t0 + dt.timedelta(seconds=sec)) for pid, aid, lat, lon, sec in points
    ]
    return spark.createDataFrame(acts, ACTIVITY), spark.createDataFrame(rows, TRACK_POINT)


def test_meeting_found_across_cells_and_buckets(spark):
    # Two users 22 m apart and 10 s apart, straddling a time-bucket edge; a third
    # user 11 km away at the same moment; a null coordinate that never meets.
    acts, pts = _tables(
        spark,
        [
            (1, 1, 40.0, 116.0, 25),
            (2, 2, 40.0002, 116.0, 35),
            (3, 3, 40.1, 116.0, 30),
            (4, 3, None, 116.0, 31),
        ],
    )
    assert {r.user_id for r in px.proximity_users(acts, pts).collect()} == {"000", "001"}
    pairs = px.proximity_pairs(acts, pts).collect()
    assert [(r.user_a, r.user_b, r.n_meetings) for r in pairs] == [("000", "001", 1)]


def test_meeting_limits_are_inclusive(spark):
    # 30 s apart exactly; the distance sits just under 50 m (0.00044966 degrees of latitude).
    acts, pts = _tables(spark, [(1, 1, 0.0, 0.0, 0), (2, 2, 0.00044966, 0.0, 30), (3, 3, 0.0, 0.0, 61)])
    assert {r.user_id for r in px.proximity_users(acts, pts).collect()} == {"000", "001"}


def test_adjacent_rule_misses_a_real_encounter_and_counts_a_coded_one(spark):
    # User 000 at 0 s and 20 s at latitude 40.0; user 001 at 10 s at 40.1 (11 km):
    # the coded rule counts 000 (11 km <= 50 km) while no true meeting exists.
    acts, pts = _tables(spark, [(1, 1, 40.0, 116.0, 0), (2, 1, 40.0, 116.0, 20), (3, 2, 40.1, 116.0, 10)])
    assert px.adjacent_proximity_user_count(acts, pts).collect()[0].user_count == 1
    assert px.proximity_users(acts, pts).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_adjacent_rule_is_exact_for_any_range_count(spark, scale, partitions):
    root = data_dir(scale)
    store_activity = an._store(spark, root).activity
    store_points = an._store(spark, root).track_point
    got = px.adjacent_proximity_points(store_activity, store_points, partitions=partitions)
    assert_same_rows(got, duckdb_frame(root, px.ADJACENT_PROXIMITY_POINTS_SQL))


def test_adjacent_rule_with_a_crowded_second(spark):
    # Forty points of three users within the same two seconds, split over many ranges.
    pts = [(i + 1, i % 3 + 1, 40.0 + 0.0001 * i, 116.0, i // 20) for i in range(40)]
    acts, points = _tables(spark, pts)
    got = px.adjacent_proximity_points(acts, points, partitions=16).collect()
    # Every point after the first of its user follows another user's point, 0-1 s after its own last point.
    assert len(got) == 37
    assert {r.user_id for r in got} == {"000", "001", "002"}


@pytest.mark.parametrize("cell_meters,bucket_seconds", [(50.0, 30), (100.0, 30), (500.0, 300)])
def test_meetings_do_not_depend_on_grid_size(spark, cell_meters, bucket_seconds):
    root = data_dir("sf0.01")
    s = an._store(spark, root)
    got = px.meetings(s.activity, s.track_point, cell_meters=cell_meters, bucket_seconds=bucket_seconds)
    want = px.meetings(s.activity, s.track_point)
    assert_same_rows(got, want.toPandas())
