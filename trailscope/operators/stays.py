"""Where users stay, and the shape of their tracks.

These rules walk along a track point by point, each step depending on the one
before, so they run as grouped pandas functions: an activity is one recording
and a user's stays each take a stated time, which keeps both small enough for a
task. Everything around the walk is a Spark plan.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.geo import SPHERE_RADIUS_KM
from trailscope.functions.time import seconds_between

RADIUS_M = SPHERE_RADIUS_KM * 1000
STAY = "activity_id long, first_point_id long, arrival timestamp_ntz, departure timestamp_ntz, lat double, lon double, n_points long"
KEPT_POINT = "activity_id long, point_id long, lat double, lon double, date_time timestamp_ntz"


def mapped_points(track_point: DataFrame) -> DataFrame:
    """Points with an activity, an id and valid coordinates."""
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return track_point.where(valid & F.col("activity_id").isNotNull() & F.col("id").isNotNull()).select(
        "activity_id", F.col("id").alias("point_id"), "lat", "lon", "date_time"
    )


def metres(lat, lon, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Haversine distance in metres from one place to others, all in radians."""
    a = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))


def run_end(lat: np.ndarray, lon: np.ndarray, anchor: int, radius_m: float) -> int:
    """Position of the first point after ``anchor`` that is more than ``radius_m`` away from it."""
    start, size = anchor + 1, 16
    while start < len(lat):
        far = metres(lat[anchor], lon[anchor], lat[start : start + size], lon[start : start + size]) > radius_m
        if far.any():
            return start + int(far.argmax())
        start, size = start + size, size * 2
    return len(lat)


def stay_points(activity: DataFrame, track_point: DataFrame, radius_m: float = 200.0, min_minutes: int = 20) -> DataFrame:
    """Places where a user stayed within ``radius_m`` of a first point for ``min_minutes`` or longer.

    A stay starts at an anchor and holds the points after it up to the first one
    too far away. After a stay the next anchor follows its last point; after a
    run too short for a stay, the point after the anchor is next.
    """
    least = np.timedelta64(int(min_minutes * 60), "s")

    def find(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("point_id")
        lat, lon = np.radians(track["lat"].to_numpy()), np.radians(track["lon"].to_numpy())
        time = track["date_time"].to_numpy()
        found, anchor = [], 0
        while anchor < len(track):
            end = run_end(lat, lon, anchor, radius_m)
            if time[end - 1] - time[anchor] >= least:
                run = track.iloc[anchor:end]
                found.append((run["activity_id"].iat[0], run["point_id"].iat[0], time[anchor], time[end - 1], run["lat"].mean(), run["lon"].mean(), len(run)))
                anchor = end
            else:
                anchor += 1
        names = ["activity_id", "first_point_id", "arrival", "departure", "lat", "lon", "n_points"]
        return pd.DataFrame(found, columns=names)

    stays = mapped_points(track_point).groupBy("activity_id").applyInPandas(find, STAY)
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    return stays.join(owners, "activity_id").select("user_id", "activity_id", "first_point_id", "arrival", "departure", "lat", "lon", "n_points")


def linked_groups(lat: np.ndarray, lon: np.ndarray, link_m: float) -> np.ndarray:
    """A group number for each place (radians); places at most ``link_m`` apart share a group, also through others.

    Places are put into cubes so small that all places in one are linked. Then
    only neighbouring cubes are compared, until a first link joins them.
    """
    xyz = RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    cubes, cube_of = np.unique(np.floor(xyz / max(link_m * 0.57, 1e-3)).astype(np.int64), axis=0, return_inverse=True)
    cube_of = cube_of.ravel()
    members = np.split(np.argsort(cube_of, kind="stable"), np.cumsum(np.bincount(cube_of))[:-1])
    place = {tuple(c): i for i, c in enumerate(cubes.tolist())}
    group = list(range(len(cubes)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    for (x, y, z), i in place.items():
        for dx, dy, dz in steps:
            j = place.get((x + dx, y + dy, z + dz))
            if j is None or top(i) == top(j):
                continue
            other = members[j]
            if any((metres(lat[m], lon[m], lat[other], lon[other]) <= link_m).any() for m in members[i]):
                group[top(i)] = top(j)
    return np.array([top(i) for i in range(len(cubes))])[cube_of]


def user_places(stays: DataFrame, link_m: float = 200.0) -> DataFrame:
    """The places of each user: stays connected by steps of at most ``link_m`` metres.

    ``stays`` is the result of :func:`stay_points`. A place is named by its smallest first_point_id.
    """

    def join(own: pd.DataFrame) -> pd.DataFrame:
        place = linked_groups(np.radians(own["lat"].to_numpy()), np.radians(own["lon"].to_numpy()), link_m)
        return own.assign(place=own.groupby(place)["first_point_id"].transform("min"))

    own = stays.select("user_id", "first_point_id", "arrival", "departure", "lat", "lon")
    placed = own.groupBy("user_id").applyInPandas(join, "user_id string, first_point_id long, arrival timestamp_ntz, departure timestamp_ntz, lat double, lon double, place long")
    return placed.groupBy("user_id", F.col("place").alias("first_point_id")).agg(
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("n_stays"),
        F.count_distinct(F.to_date("arrival")).alias("n_days"),
        F.sum(seconds_between("arrival", "departure")).alias("total_seconds"),
        F.min("arrival").alias("first_arrival"),
    )


def shape_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points keep a line's shape: each dropped one is within ``tolerance`` of the line through the kept ones."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    spans = [(0, len(x) - 1)]
    while spans:
        first, last = spans.pop()
        if last - first < 2:
            continue
        dx, dy = x[last] - x[first], y[last] - y[first]
        px, py = x[first + 1 : last] - x[first], y[first + 1 : last] - y[first]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
        away = np.hypot(px - along * dx, py - along * dy)
        farthest = int(away.argmax())
        if away[farthest] > tolerance:
            middle = first + 1 + farthest
            keep[middle] = True
            spans += [(first, middle), (middle, last)]
    return keep


def simplify_tracks(track_point: DataFrame, tolerance_m: float = 10.0) -> DataFrame:
    """The points that keep each activity's shape on a flat map within ``tolerance_m`` metres."""

    def thin(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("point_id")
        lat, lon = np.radians(track["lat"].to_numpy()), np.radians(track["lon"].to_numpy())
        return track[shape_points(RADIUS_M * np.cos(lat[0]) * lon, RADIUS_M * lat, tolerance_m)]

    return mapped_points(track_point).groupBy("activity_id").applyInPandas(thin, KEPT_POINT)
