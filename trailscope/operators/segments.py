"""Track segments: each point paired with its successor in the same activity.

The successor is the point with the next larger id among the points of the
same activity, which is file order, not time order.

A window partitioned by activity alone would put one very large activity in a
single task. So ids are cut into blocks, and ``lead`` runs per (activity,
block). Only the first and last point of each block are left without a
neighbour on one side; a second window over these edge points pairs the last
point of a block with the first of the next. The points are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailscope.functions.geo import SPHERE_RADIUS_KM, haversine_km, haversine_sql
from trailscope.functions.time import seconds_between

# Points per id block of the successor search.
BLOCK_SIZE = 4096


def successor_pairs(
    points: DataFrame, columns: list[str], block_size: int = BLOCK_SIZE, keep_last: bool = False, by_block: bool = False
) -> DataFrame:
    """Each point that has a successor, with the successor's id and ``columns``.

    Output: activity_id, id, next_id, and for each column ``c`` both ``c`` and
    ``next_c``. With ``keep_last``, an activity's last point stays too, with null
    next values. Points with a null ``activity_id`` or ``id`` are ignored. A
    window holds one block of ids, or the edge points of one activity: at most
    two for every ``block_size`` ids.

    With ``by_block``, which saves a shuffle, only points of one block are paired.
    The output then also has ``block`` and whether a point is its ``first``.
    """
    names = ["id", *columns]
    pts = points.where(F.col("activity_id").isNotNull() & F.col("id").isNotNull()).select("activity_id", *names)
    pts = pts.withColumn("block", F.floor(F.col("id") / F.lit(block_size)))
    within = Window.partitionBy("activity_id", "block").orderBy("id")
    pts = pts.select("*", F.lead(F.struct(*names)).over(within).alias("follower"), F.lag("id").over(within).isNull().alias("first"))
    if not by_block:
        pts = pts.withColumn("edge", F.col("first") | F.col("follower").isNull())
        pts = pts.withColumn("group", F.when(~F.col("edge"), F.col("block")))
        across = F.lead(F.struct(*names)).over(Window.partitionBy("activity_id", "edge", "group").orderBy("id"))
        pts = pts.withColumn("follower", F.coalesce("follower", across))
    if not keep_last:
        pts = pts.where(F.col("follower").isNotNull())
    followers = [F.col(f"follower.{n}").alias(f"next_{n}") for n in names]
    return pts.select("activity_id", *names, *followers, *(["block", "first"] if by_block else []))


def track_segments(
    track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM, block_size: int = BLOCK_SIZE, by_block: bool = False
) -> DataFrame:
    """One row per point that has a successor: distance (km) and gap (s) to it.

    Points with a null ``activity_id`` are ignored; a null coordinate gives a
    null distance; the gap may be negative when time steps backwards.

    With ``by_block``, points are paired inside blocks of ids only. Every point
    stays, with its ``lat``, ``lon``, ``block`` and whether it is the ``first`` there.
    """
    pairs = successor_pairs(track_point, ["date_time", "lat", "lon"], block_size, keep_last=by_block, by_block=by_block)
    return pairs.select(
        "activity_id",
        F.col("id").alias("point_id"),
        F.col("next_id").alias("next_point_id"),
        "date_time",
        "next_date_time",
        haversine_km("lat", "lon", "next_lat", "next_lon", radius_km).alias("distance_km"),
        seconds_between("date_time", "next_date_time").alias("gap_seconds"),
        *(["lat", "lon", "block", "first"] if by_block else []),
    )


def segments_of(track_point: DataFrame, activities: DataFrame, radius_km: float = SPHERE_RADIUS_KM) -> DataFrame:
    """Segments of the given activities only; the semi-join drops other points before any sort."""
    keep = activities.select(F.col("id").alias("activity_id"))
    return track_segments(track_point.join(keep, "activity_id", "left_semi"), radius_km)


def _segments_sql(radius_km: float) -> str:
    dist = haversine_sql("p.lat", "p.lon", "n.lat", "n.lon", radius_km)
    return f"""
SELECT p.activity_id, p.id AS point_id, n.id AS next_point_id, p.date_time,
       n.date_time AS next_date_time, {dist} AS distance_km,
       CAST(epoch(n.date_time) - epoch(p.date_time) AS BIGINT) AS gap_seconds
FROM (SELECT *, lead(id) OVER (PARTITION BY activity_id ORDER BY id) AS nid
      FROM track_point WHERE activity_id IS NOT NULL) p
JOIN track_point n ON n.id = p.nid AND n.activity_id = p.activity_id
"""


# Reference query for track_segments with the default radius.
TRACK_SEGMENTS_SQL = _segments_sql(SPHERE_RADIUS_KM)
