"""Stays, places, thinned tracks and inferred modes: brute force, stated laws and small worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trailscope.operators import modes, stays
from trailscope.plans import analyses as an
from trailscope.sources.store import read_store

START = dt.datetime(2010, 5, 1, 8)


def walked_stays(points: list, radius_m: float, seconds: int) -> list:
    """Stays of one activity by the plain rule, point by point."""
    found, i = [], 0
    while i < len(points):
        j = i + 1
        while j < len(points) and stays.metres(*np.radians(points[i][1:3]), *np.radians(np.array([points[j][1:3]]).T))[0] <= radius_m:
            j += 1
        if (points[j - 1][3] - points[i][3]).total_seconds() >= seconds:
            found.append((points[i][0], points[i][3], points[j - 1][3], j - i))
            i = j
        else:
            i += 1
    return found


def test_stays_match_the_plain_rule(spark):
    root = data_dir("sf0.01")
    rows = stays.mapped_points(read_store(spark, root).track_point).orderBy("activity_id", "point_id").collect()
    tracks: dict = {}
    for r in rows:
        tracks.setdefault(r.activity_id, []).append((r.point_id, r.lat, r.lon, r.date_time))
    want = sorted(s for track in tracks.values() for s in walked_stays(track, 500, 300))
    got = an.stay_points(spark, root, radius_m=500, min_minutes=5).collect()
    assert want and sorted((r.first_point_id, r.arrival, r.departure, r.n_points) for r in got) == want


def test_places_join_stays_in_a_chain_for_one_user_only(spark):
    step = 150 / 111_194.0  # 150 m along a meridian
    spots = [("a", 10, 0.0), ("a", 20, step), ("a", 30, 2 * step), ("a", 40, 10 * step), ("b", 50, step)]
    rows = [(u, i, START + dt.timedelta(days=i), START + dt.timedelta(days=i, hours=1), lat, 0.0) for u, i, lat in spots]
    found = stays.user_places(spark.createDataFrame(rows, "user_id string, first_point_id long, arrival timestamp_ntz, departure timestamp_ntz, lat double, lon double"))
    places = {r.first_point_id: r for r in found.collect()}
    assert {i: (r.user_id, r.n_stays, r.n_days, r.total_seconds) for i, r in places.items()} == {
        10: ("a", 3, 3, 10800), 40: ("a", 1, 1, 3600), 50: ("b", 1, 1, 3600)
    }
    assert places[10].lat == pytest.approx(step)


def test_linked_groups_match_all_pairs():
    rng = np.random.default_rng(1)
    lat, lon = np.radians(50 + rng.normal(0, 0.01, 300)), np.radians(rng.normal(0, 0.015, 300))
    group = np.arange(300)
    for _ in range(300):
        before = group.copy()
        for i in range(300):
            near = stays.metres(lat[i], lon[i], lat, lon) <= 200
            group[near] = group[near].min()
        if (group == before).all():
            break
    found = stays.linked_groups(lat, lon, 200)
    assert len(set(group)) == len(set(found)) == len(set(zip(group, found)))


def test_dropped_points_stay_within_tolerance():
    rng = np.random.default_rng(2)
    x, y = np.cumsum(rng.normal(0, 8, (2, 500)), axis=1)
    keep = np.flatnonzero(stays.shape_points(x, y, 10.0))
    assert keep[0] == 0 and keep[-1] == 499 and len(keep) < 400
    for a, b in zip(keep, keep[1:]):
        d = np.array([x[b] - x[a], y[b] - y[a]])
        p = np.stack([x[a:b] - x[a], y[a:b] - y[a]], axis=1)
        t = np.clip(p @ d / max(d @ d, 1e-12), 0, 1)
        assert np.hypot(*(p - t[:, None] * d).T).max() <= 10.0 + 1e-9
    assert stays.shape_points(np.zeros(1), np.zeros(1), 10.0).tolist() == [True]


def test_thinned_tracks_keep_ends(spark):
    root = data_dir("sf0.01")
    ends = [F.min("point_id"), F.max("point_id")]
    valid = stays.mapped_points(read_store(spark, root).track_point)
    thinned = an.simplify_tracks(spark, root)
    assert thinned.count() < valid.count()
    assert sorted(thinned.groupBy("activity_id").agg(*ends).collect()) == sorted(valid.groupBy("activity_id").agg(*ends).collect())


def test_most_labelled_modes_are_recognised(spark):
    labelled = an.infer_transport_modes(spark, data_dir("sf0.1")).where("transportation_mode IS NOT NULL")
    assert labelled.agg(F.avg((F.col("transportation_mode") == F.col("predicted_mode")).cast("int"))).first()[0] > 0.8


def test_a_label_does_not_predict_itself(spark):
    store = read_store(spark, data_dir("sf0.01"))
    first = modes.infer_transport_modes(store.activity, store.track_point).where("transportation_mode = 'walk'").orderBy("activity_id").first()
    other = F.when(F.col("id") == first.activity_id, F.lit("airplane")).otherwise(F.col("transportation_mode"))
    again = modes.infer_transport_modes(store.activity.withColumn("transportation_mode", other), store.track_point)
    assert again.where(F.col("activity_id") == first.activity_id).first().predicted_mode == first.predicted_mode
    alone = store.activity.withColumn("transportation_mode", F.when(F.col("id") == first.activity_id, F.lit("walk")))
    assert modes.infer_transport_modes(alone, store.track_point).where(F.col("activity_id") == first.activity_id).first().predicted_mode is None
