"""Positions, similar and shared routes, hotspots, visitors and smoothing: reference SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.operators import labels, positions, routes, smoothing, zones
from trailscope.operators.stays import metres
from trailscope.plans import analyses as an
from trailscope.plans import raw_jobs as rj

POINT = "id long, activity_id long, lat double, lon double, date_time timestamp_ntz"
START = dt.datetime(2010, 3, 28, 0, 0)

JOBS = [
    (an.positions_at_times, positions.POSITIONS_AT_TIMES_SQL),
    (an.zone_hotspots, zones.ZONE_HOTSPOTS_SQL),
    (rj.label_overlaps, labels.LABEL_OVERLAPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duckdb_frame(root, sql), rel=1e-9, abs_tol=1e-9)


def points_of(spark, tracks: dict[int, list[tuple[float, float]]]):
    rows = [(a * 10_000 + i, a, *place, START + dt.timedelta(seconds=i)) for a, track in tracks.items() for i, place in enumerate(track)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, POINT)


def owners_of(spark, users: dict[int, str]):
    return spark.createDataFrame(list(users.items()), "id long, user_id string")


# ---------------------------------------------------------------- positions at full hours


def test_positions_between_activities_and_in_any_zone(spark):
    """The hour lies between two activities, in a night when clocks change; a later id at the same time does not count."""
    at = dt.datetime(2010, 3, 28, 2, 0)
    rows = [(5, 1, 10.0, 20.0, at - dt.timedelta(seconds=100)), (9, 1, 77.0, 77.0, at - dt.timedelta(seconds=100)), (7, 2, 13.0, 26.0, at + dt.timedelta(seconds=200))]
    rows += [(20, 2, None, 1.0, at), (21, 2, 91.0, 1.0, at)]
    acts = owners_of(spark, {1: "000", 2: "000"})
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        (row,) = positions.positions_at_times(acts, spark.createDataFrame(rows, POINT)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.user_id, row.at_time, row.gap_seconds) == ("000", at, 300)
    assert (row.lat, row.lon) == (pytest.approx(11.0), pytest.approx(22.0))


# ---------------------------------------------------------------- labels by overlap


def test_longest_overlap_of_short_and_long_spans(spark):
    """Made-up spans from minutes to years; the result equals a comparison of every activity with every label."""
    rng = random.Random(5)

    def span():
        start = START + dt.timedelta(seconds=rng.randrange(3_000_000))
        return start, start + dt.timedelta(seconds=rng.choice([-50, 0, 1, 900, 3600, 50_000, 400_000, 90_000_000]) + rng.randrange(60))

    acts = [(f"{i % 3:03d}", f"f{i}", "car" if i % 10 == 0 else None, *span()) for i in range(300)]
    named = [(f"{i % 4:03d}", *span(), rng.choice(["bus", "walk"])) for i in range(200)]
    found = labels.label_overlaps(
        spark.createDataFrame(acts, "user_id string, file_name string, transportation_mode string, start_date_time timestamp_ntz, end_date_time timestamp_ntz"),
        spark.createDataFrame(named, "user_id string, start_date_time timestamp_ntz, end_date_time timestamp_ntz, transportation_mode string"),
    )
    expected = set()
    for user, name, mode, start, end in acts:
        shared = [(int((min(end, e) - max(start, s)).total_seconds()), s, e, m) for u, s, e, m in named if u == user and s < e]
        shared = [x for x in shared if x[0] > 0]
        if mode is None and start < end and shared:
            best = min(shared, key=lambda x: (-x[0], x[1], x[2], x[3]))
            expected.add((user, name, start, end, best[1], best[2], best[3], best[0]))
    assert {tuple(row) for row in found.collect()} == expected and expected


# ---------------------------------------------------------------- similar tracks


def walked_apart(a: list, b: list) -> float:
    """The joint walk's distance by the plain table over all pairs of points."""
    a, b = np.radians(a), np.radians(b)
    table = np.empty((len(a), len(b)))
    for i, (lat, lon) in enumerate(a):
        apart = metres(lat, lon, b[:, 0], b[:, 1])
        for j in range(len(b)):
            earlier = [table[x, y] for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0]
            table[i, j] = max(apart[j], min(earlier)) if earlier else apart[j]
    return table[-1, -1]


def test_similar_tracks_equal_a_full_comparison(spark):
    """Noisy copies of a few routes, one around a pole and one over longitude 180, walked at other speeds, back, and cut short."""
    rng = random.Random(7)
    bases = [
        [(40.0 + i * 5e-4, 116.0 + i * i * 2e-5) for i in range(30)],
        [(89.9999, lon) for lon in range(-170, 170, 20)],
        [(10.0, 179.99 + i * 1e-3) for i in range(20)],
        [(-33.0, 18.0)],
    ]
    tracks = {}
    for n in range(48):
        base = bases[n % 4]
        noise = rng.choice([0, 2e-4, 6e-4])
        track = [(lat + rng.uniform(-noise, noise) * (lat < 80), (lon + rng.uniform(-noise, noise) + 180) % 360 - 180) for lat, lon in base for _ in range(rng.choice([1, 1, 2]))]
        tracks[n] = track[::-1] if n % 11 == 5 else track[: len(track) // 2 + 1] if n % 13 == 6 else track
    found = {(r.activity_a, r.activity_b): r.distance_m for r in routes.similar_tracks(points_of(spark, tracks)).collect()}
    every = {(a, b): walked_apart(tracks[a], tracks[b]) for a in tracks for b in tracks if a < b}
    expected = {pair: d for pair, d in every.items() if d <= 100}
    assert found.keys() == expected.keys() and 100 < len(expected) < len(every) / 2
    assert all(found[pair] == pytest.approx(d, abs=1e-5) for pair, d in expected.items())


# ---------------------------------------------------------------- shared routes


def test_frequent_routes_equal_all_stretches(spark):
    """Made-up zone walks; every stretch of every walk is counted plainly."""
    rng = random.Random(2)
    walks = {a: [rng.choice("abc") for _ in range(rng.randint(0, 12))] for a in range(40)}
    users = {a: f"{a % 5:03d}" for a in walks}
    tracks = {a: [(0.51 + "abc".index(z), -0.49) for z in walk] for a, walk in walks.items()}
    riders, rides = defaultdict(set), defaultdict(set)
    for a, walk in walks.items():
        zones_ = [f"{'abc'.index(z)}:-1" for i, z in enumerate(walk) if i == 0 or walk[i - 1] != z]
        for i in range(len(zones_)):
            for j in range(i + 3, len(zones_) + 1):
                riders[">".join(zones_[i:j])].add(users[a])
                rides[">".join(zones_[i:j])].add(a)
    expected = {(r, r.count(">") + 1, len(u), len(rides[r])) for r, u in riders.items() if len(u) >= 2}
    found = routes.frequent_routes(owners_of(spark, users), points_of(spark, tracks), cells_per_degree=1)
    assert {tuple(row) for row in found.collect()} == expected and max(n for _, n, _, _ in expected) > 4


# ---------------------------------------------------------------- visitors


def test_visitors_from_summaries(spark, scratch):
    root = data_dir("sf0.1")
    exact = {(r.lat_cell, r.lon_cell): r.n_users for r in duckdb_frame(root, zones.ZONE_VISITORS_SQL).itertuples()}
    found = {(r.lat_cell, r.lon_cell): r.n_users for r in an.zone_visitors(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[zone] - n) <= max(1, 0.1 * n) for zone, n in exact.items())


def test_many_visitors_stay_within_a_tenth(spark, scratch):
    """20,000 made-up users on three days, each on two of them; any range counts a user once."""
    acts = spark.range(20_000).selectExpr("id", "cast(id as string) as user_id")
    twice = "explode(sequence(0, 1)) as again"
    points = spark.range(20_000).selectExpr("id", "id as activity_id", "1.0D as lat", "1.0D as lon", twice).selectExpr(
        "id * 2 + again as id", "activity_id", "lat", "lon", "timestamp_ntz'2010-01-31 12:00:00' + make_dt_interval(cast((activity_id + again) % 3 as int)) as date_time"
    )
    folder = f"{scratch}/summaries"
    zones.write_daily_visitors(zones.daily_visitors(acts, points), folder)
    first = dt.date(2010, 1, 31)
    for days, exact in ((1, 13_333), (2, 20_000), (3, 20_000)):
        (row,) = zones.zone_visitors(spark, folder, first, first + dt.timedelta(days=days - 1)).collect()
        assert row.n_users == pytest.approx(exact, rel=0.1)


# ---------------------------------------------------------------- smoothing


def test_smoothing_solves_the_stated_problem():
    rng = np.random.default_rng(4)
    seconds = np.cumsum(rng.integers(1, 60, 80)).astype(float)
    values = np.stack([40 + np.cumsum(rng.normal(0, 1e-4, 80)), 116 + np.cumsum(rng.normal(0, 1e-4, 80))], 1)
    speed = np.diff(np.eye(80), axis=0) / np.diff(seconds)[:, None]
    change = np.diff(speed, axis=0)
    expected = np.linalg.solve(np.eye(80) + 25 * change.T @ change, values)
    assert np.allclose(smoothing.smoothed(values, seconds, 25.0), expected, rtol=0, atol=1e-10)


def test_smoothed_pieces(spark):
    """Steady movement stays; a cut separates pieces; points without a valid place are left out."""
    steady = [(1.0 + i * 1e-3, 2.0 - i * 1e-3) for i in range(10)]
    points = points_of(spark, {1: steady, 2: [(5.0, 5.0), (6.0, 6.0)], 3: [(91.0, 0.0)]})
    rows = sorted(smoothing.smoothed_tracks(points).collect(), key=lambda r: r.point_id)
    assert [(r.lat, r.lon) for r in rows] == [pytest.approx(place, abs=1e-12) for place in [*steady, (5.0, 5.0), (6.0, 6.0)]]
    late = spark.createDataFrame([(i, 1, 0.0 if i < 3 else 9.0, 0.0, START + dt.timedelta(seconds=i + 360 * (i >= 3))) for i in range(6)], POINT)
    assert sorted(r.lat for r in smoothing.smoothed_tracks(late).collect()) == [0.0] * 3 + [9.0] * 3
