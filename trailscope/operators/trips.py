"""Trips: what each user did on each day, where trips lead, and segments too fast for their mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.geo import SPHERE_RADIUS_KM, haversine_km
from trailscope.functions.time import seconds_between
from trailscope.operators.segments import TRACK_SEGMENTS_SQL, segments_of, successor_pairs

# Highest speed in km/h at which each transport mode is believable.
SPEED_LIMITS_KMH = {
    "walk": 20.0, "run": 40.0, "bike": 80.0, "boat": 120.0, "bus": 130.0, "subway": 130.0,
    "car": 220.0, "taxi": 220.0, "motorcycle": 250.0, "train": 450.0, "airplane": 1200.0,
}


def user_daily_activity_calendar(activity: DataFrame, track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM) -> DataFrame:
    """Per user and date with a recorded point: activities, kilometres and recorded seconds.

    A segment counts for the date of its first point. Points are reduced to one
    row per activity and date before they meet the activities.
    """
    steps = successor_pairs(track_point, ["date_time", "lat", "lon"], keep_last=True)
    per_activity = steps.groupBy("activity_id", F.to_date("date_time").alias("activity_date")).agg(
        F.sum(haversine_km("lat", "lon", "next_lat", "next_lon", radius_km)).alias("km"),
        F.sum(seconds_between("date_time", "next_date_time")).alias("seconds"),
    )
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    return per_activity.join(owners, "activity_id").groupBy("user_id", "activity_date").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("recorded_seconds"),
    )


def trip_speed_outliers(
    activity: DataFrame, track_point: DataFrame, limits_kmh: Mapping[str, float] = SPEED_LIMITS_KMH, radius_km: float = SPHERE_RADIUS_KM
) -> DataFrame:
    """Segments faster than their activity's transport mode allows; modes without a limit give none."""
    limits = F.create_map(*(F.lit(x) for mode, limit in limits_kmh.items() for x in (mode, float(limit))))
    judged = activity.where(F.col("transportation_mode").isin(*limits_kmh)).select(
        "id", "user_id", "transportation_mode", limits[F.col("transportation_mode")].alias("limit_kmh")
    )
    moving = segments_of(track_point, judged, radius_km).where(F.col("gap_seconds") > 0)
    speed = F.col("distance_km") / (F.col("gap_seconds") / F.lit(3600.0))
    fast = moving.withColumn("speed_kmh", speed).join(judged.withColumnRenamed("id", "activity_id"), "activity_id")
    return fast.where(F.col("speed_kmh") > F.col("limit_kmh")).select(
        "user_id", "activity_id", "transportation_mode", "point_id", "next_point_id", "distance_km", "gap_seconds", "speed_kmh", "limit_kmh"
    )


def origin_destination_flows(activity: DataFrame, track_point: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """Trips and users between map zones, per transport mode.

    A trip runs from the zone of its first point to that of its last one, by
    point id, among points with valid coordinates.
    """
    valid = track_point.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    cell = F.struct(*(F.floor(F.col(c) * cells_per_degree).cast("long").alias(c) for c in ("lat", "lon")))
    ends = valid.groupBy("activity_id").agg(F.min_by(cell, "id").alias("origin"), F.max_by(cell, "id").alias("destination"))
    trips = activity.withColumnRenamed("id", "activity_id").join(ends, "activity_id")
    return trips.groupBy(
        F.col("origin.lat").alias("from_lat_cell"),
        F.col("origin.lon").alias("from_lon_cell"),
        F.col("destination.lat").alias("to_lat_cell"),
        F.col("destination.lon").alias("to_lon_cell"),
        "transportation_mode",
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(seconds_between("start_date_time", "end_date_time")).alias("avg_seconds"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

USER_DAILY_ACTIVITY_CALENDAR_SQL = f"""
WITH seg AS ({TRACK_SEGMENTS_SQL}),
days AS (SELECT a.user_id, CAST(p.date_time AS DATE) AS activity_date, count(DISTINCT a.id) AS n_activities
         FROM activity a JOIN track_point p ON p.activity_id = a.id GROUP BY ALL),
moved AS (SELECT a.user_id, CAST(s.date_time AS DATE) AS activity_date, sum(s.distance_km) AS km, sum(s.gap_seconds) AS seconds
          FROM activity a JOIN seg s ON s.activity_id = a.id GROUP BY ALL)
SELECT user_id, activity_date, n_activities, coalesce(km, 0) AS total_km, CAST(coalesce(seconds, 0) AS BIGINT) AS recorded_seconds
FROM days LEFT JOIN moved USING (user_id, activity_date)
"""

_LIMITS = ", ".join(f"('{mode}', {limit})" for mode, limit in SPEED_LIMITS_KMH.items())

TRIP_SPEED_OUTLIERS_SQL = f"""
WITH seg AS ({TRACK_SEGMENTS_SQL}), limits(transportation_mode, limit_kmh) AS (VALUES {_LIMITS})
SELECT a.user_id, s.activity_id, a.transportation_mode, s.point_id, s.next_point_id, s.distance_km, s.gap_seconds,
       s.distance_km / (s.gap_seconds / 3600.0) AS speed_kmh, CAST(limit_kmh AS DOUBLE) AS limit_kmh
FROM seg s JOIN activity a ON a.id = s.activity_id JOIN limits USING (transportation_mode)
WHERE s.gap_seconds > 0 AND s.distance_km / (s.gap_seconds / 3600.0) > limit_kmh
"""

ORIGIN_DESTINATION_FLOWS_SQL = """
WITH zones AS (SELECT activity_id, id, CAST(floor(lat * 20) AS BIGINT) AS y, CAST(floor(lon * 20) AS BIGINT) AS x
               FROM track_point WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
ends AS (SELECT activity_id, arg_min(y, id) AS from_lat_cell, arg_min(x, id) AS from_lon_cell,
                arg_max(y, id) AS to_lat_cell, arg_max(x, id) AS to_lon_cell FROM zones GROUP BY activity_id)
SELECT from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, transportation_mode, count(*) AS n_trips,
       count(DISTINCT user_id) AS n_users, avg(epoch(end_date_time) - epoch(start_date_time)) AS avg_seconds
FROM ends e JOIN activity a ON a.id = e.activity_id GROUP BY ALL
"""
