"""Activities that follow the same route, and routes that several users share."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailscope.functions.geo import SPHERE_RADIUS_KM, ecef_metres
from trailscope.operators.segments import successor_pairs
from trailscope.operators.stays import mapped_points

AXES = ("x", "y", "z")
ENDS = ("first", "last")


def joint_walk_metres(a: np.ndarray, b: np.ndarray, limit: float) -> float | None:
    """Smallest distance that two walkers need at most when each goes along its track, never back; None beyond ``limit``.

    Tracks are points as rows x, y, z in metres. The table over all pairs of
    positions is filled one diagonal after the other, each from the two before.
    """
    n, m = len(a), len(b)
    limit = limit * limit
    before, last = np.full(n + 1, np.inf), np.full(n + 1, np.inf)  # entry i + 1 belongs to point i of a
    for diagonal in range(n + m - 1):
        i = np.arange(max(0, diagonal - m + 1), min(n, diagonal + 1))
        apart = ((a[i] - b[diagonal - i]) ** 2).sum(1)
        reached = np.minimum(np.minimum(last[i], last[i + 1]), before[i]) if diagonal else 0.0
        now = np.full(n + 1, np.inf)
        now[i + 1] = np.maximum(apart, reached)
        if now.min() > limit and last.min() > limit:
            return None
        before, last = last, now
    return float(np.sqrt(last[n])) if last[n] <= limit else None


def _tracks(track_point: DataFrame) -> DataFrame:
    """One row per activity with valid points: activity_id, track (points in id order, in metres around the Earth's centre), shape.

    Equal shapes are equal tracks; a shape is a digest of the recorded coordinates.
    """
    points = mapped_points(track_point)
    metres = ecef_metres("lat", "lon", SPHERE_RADIUS_KM)
    point = F.struct("point_id", *(axis.alias(name) for name, axis in zip(AXES, metres)), "lat", "lon")
    tracks = points.groupBy("activity_id").agg(F.sort_array(F.collect_list(point)).alias("points"))
    recorded = F.to_json(F.transform("points", lambda p: F.struct(p.lat.alias("a"), p.lon.alias("o"))))
    return tracks.select("activity_id", F.transform("points", lambda p: F.struct(*(p[a].alias(a) for a in AXES))).alias("track"), F.md5(recorded).alias("shape"))


def similar_tracks(track_point: DataFrame, max_m: float = 100.0) -> DataFrame:
    """Pairs of activities whose tracks can be walked together at most ``max_m`` metres apart, in the same direction.

    Points count in id order, without invalid coordinates; times do not matter.
    Both walks start at the first points and end at the last ones, so only tracks
    whose ends are near each other are compared, found by grid cells of both ends.
    Their extents must agree too. Equal tracks are compared once, and the pairs of
    their activities follow from that.
    """
    tracks = _tracks(track_point).checkpoint()  # read by every step below
    members = tracks.select("activity_id", "shape")
    diameter = 2 * SPHERE_RADIUS_KM * 1000
    slack = diameter * float(np.sin(min(max_m / diameter, np.pi / 2))) + 1e-6  # the same distance as a straight line, and a little more
    cell = 8 * slack

    def extent(axis: str) -> list[Column]:
        values = F.transform("track", lambda p: p[axis])
        return [F.array_min(values).alias(f"low_{axis}"), F.array_max(values).alias(f"high_{axis}")]

    ends = [F.element_at("track", at)[axis].alias(f"{end}_{axis}") for end, at in zip(ENDS, (1, -1)) for axis in AXES]
    shapes = tracks.groupBy("shape").agg(F.first("track").alias("track")).select("shape", *ends, *(c for axis in AXES for c in extent(axis))).checkpoint()
    keys = [f"{end}_{axis}" for end, axis in product(ENDS, AXES)]
    own = shapes.select("*", *(F.floor(F.col(k) / cell).alias(f"{k}_cell") for k in keys))
    near = shapes
    for k in keys:
        near = near.withColumn(f"{k}_cell", F.explode(F.array_distinct(F.array(*(F.floor((F.col(k) + d) / cell) for d in (-slack, slack))))))
    agree = F.col("a.shape") < F.col("b.shape")
    for end in ENDS:
        agree &= sum((F.col(f"a.{end}_{axis}") - F.col(f"b.{end}_{axis}")) ** 2 for axis in AXES) <= slack**2
    for axis, side in product(AXES, ("low", "high")):
        agree &= F.abs(F.col(f"a.{side}_{axis}") - F.col(f"b.{side}_{axis}")) <= slack
    same_cells = [F.col(f"a.{k}_cell") == F.col(f"b.{k}_cell") for k in keys]
    candidates = near.alias("a").join(own.alias("b"), [*same_cells, agree]).select(F.col("a.shape").alias("shape_a"), F.col("b.shape").alias("shape_b"))

    points = tracks.groupBy("shape").agg(F.first("track").alias("track"))
    walks = candidates.join(points.select(F.col("shape").alias("shape_a"), F.col("track").alias("track_a")), "shape_a")
    walks = walks.join(points.select(F.col("shape").alias("shape_b"), F.col("track").alias("track_b")), "shape_b")

    def walk(pair: pa.Table) -> pa.Table:
        points = [pair.column(track).combine_chunks().flatten() for track in ("track_a", "track_b")]
        straight = joint_walk_metres(*(np.stack([track.field(axis).to_numpy(zero_copy_only=False) for axis in AXES], 1) for track in points), slack)
        if straight is None:
            return pair.slice(0, 0).select(["shape_a", "shape_b"]).append_column("distance_m", pa.array([], pa.float64()))
        metres = diameter * np.arcsin(min(1.0, straight / diameter))
        return pair.select(["shape_a", "shape_b"]).append_column("distance_m", pa.array([metres]))

    # One pair at a time, so a task holds two tracks.
    walked = walks.groupBy("shape_a", "shape_b").applyInArrow(walk, "shape_a string, shape_b string, distance_m double")
    walked = walked.where(F.col("distance_m") <= max_m)
    a, b = (members.select(F.col("activity_id").alias(f"id_{side}"), F.col("shape").alias(f"shape_{side}")) for side in "ab")
    different = walked.join(a, "shape_a").join(b, "shape_b").select("id_a", "id_b", "distance_m")
    equal = a.join(b, (F.col("shape_a") == F.col("shape_b")) & (F.col("id_a") < F.col("id_b"))).select("id_a", "id_b", F.lit(0.0).alias("distance_m"))
    return different.union(equal).select(F.least("id_a", "id_b").alias("activity_a"), F.greatest("id_a", "id_b").alias("activity_b"), "distance_m")


def zone_sequences(track_point: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """The map zones each activity passes, in id order, equal zones in a row once: activity_id, at (1, 2, ...), zone."""
    zone = F.concat_ws(":", *(F.floor(F.col(c) * cells_per_degree).cast("string") for c in ("lat", "lon")))
    zoned = mapped_points(track_point).select("activity_id", F.col("point_id").alias("id"), zone.alias("zone"))
    # Only the points that enter a zone are numbered, so a very long activity is not sorted in one task.
    changes = successor_pairs(zoned, ["zone"]).where("zone <> next_zone").select("activity_id", F.col("next_id").alias("id"), F.col("next_zone").alias("zone"))
    entered = zoned.groupBy("activity_id").agg(F.min("id").alias("id"), F.min_by("zone", "id").alias("zone")).union(changes)
    at = F.row_number().over(Window.partitionBy("activity_id").orderBy("id"))
    return entered.select("activity_id", at.alias("at"), "zone")


def frequent_routes(activity: DataFrame, track_point: DataFrame, cells_per_degree: int = 20, min_zones: int = 3, min_users: int = 2) -> DataFrame:
    """Unbroken stretches of at least ``min_zones`` map zones that at least ``min_users`` users travelled.

    Direction matters; parts of longer routes are listed too. Routes grow by one
    zone per round: a stretch can only be frequent if it is without its last and
    without its first zone, so each round looks at the places the last one left
    and the search ends with the longest shared route.
    """
    zones = zone_sequences(track_point, cells_per_degree).join(activity.select(F.col("id").alias("activity_id"), "user_id"), "activity_id")
    along = Window.partitionBy("activity_id").orderBy("at")
    ahead = F.collect_list("zone").over(along.rowsBetween(Window.currentRow, min_zones - 1))
    places = zones.select("activity_id", "user_id", "at", ahead.alias("zones")).where(F.size("zones") == min_zones)
    places = places.select("activity_id", "user_id", "at", F.array_join("zones", ">").alias("route"))
    found, length = None, min_zones
    while True:
        # One row per activity first, so that a route that many travelled is counted in parts.
        travelled = places.select("route", "user_id", "activity_id").distinct()
        per_user = travelled.groupBy("route", "user_id").agg(F.count("*").alias("n"))
        shared = per_user.groupBy("route").agg(F.count("*").alias("n_users"), F.sum("n").alias("n_activities")).where(F.col("n_users") >= min_users)
        shared = shared.select("route", F.lit(length).cast("long").alias("n_zones"), "n_users", "n_activities").checkpoint()
        found = shared if found is None else found.union(shared)
        if shared.isEmpty():
            return found
        left = places.join(shared.select("route"), "route", "left_semi")
        follower = F.lead(F.struct("at", "route")).over(along)
        longer = left.withColumn("follower", follower).where(F.col("follower.at") == F.col("at") + 1)
        last_zone = F.substring_index("follower.route", ">", -1)
        places = longer.select("activity_id", "user_id", "at", F.concat_ws(">", "route", last_zone).alias("route")).checkpoint()
        length += 1
