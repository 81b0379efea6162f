"""Point statistics per user and per activity.

Points outnumber activities by hundreds to one, so every job here first
aggregates the points by ``activity_id`` (a partial aggregate on each mapper,
then one shuffle of at most one row per activity and partition) and only then
joins the much smaller per-activity result to the activity table. The join
never sees individual points. A join multiplies per matching activity row, so
a repeated activity id still counts its points once per activity row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def points_by_activity(track_point: DataFrame, invalid_altitude: int | None = None) -> DataFrame:
    """Per ``activity_id``: ``n_points`` and, with a marker, invalid and null altitudes."""
    aggs = [F.count(F.lit(1)).alias("n_points")]
    if invalid_altitude is not None:
        aggs += [
            F.count_if(F.col("altitude") == F.lit(invalid_altitude)).alias("n_invalid"),
            F.count_if(F.col("altitude").isNull()).alias("n_null"),
        ]
    return track_point.where(F.col("activity_id").isNotNull()).groupBy("activity_id").agg(*aggs)


def _with_user(per_activity: DataFrame, activity: DataFrame) -> DataFrame:
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    return per_activity.join(owners, "activity_id")


def points_per_user(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Number of track points per user; users without points are absent."""
    return (
        _with_user(points_by_activity(track_point), activity)
        .groupBy("user_id")
        .agg(F.sum("n_points").alias("n_points"))
    )


def points_per_user_stats(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Mean (4 places, half up), maximum and minimum points per user; one row."""
    per_user = points_per_user(activity, track_point)
    return per_user.agg(
        F.round(F.avg("n_points"), 4).alias("avg_points"),
        F.max("n_points").alias("max_points"),
        F.min("n_points").alias("min_points"),
    )


def points_per_activity_stats(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Per mode (null its own row): activities and mean/max/min points per activity.

    Activities without points count 0, hence the left join from the activity side.
    """
    counts = points_by_activity(track_point)
    per_activity = activity.select(F.col("id").alias("activity_id"), "transportation_mode").join(
        counts, "activity_id", "left"
    )
    n = F.coalesce(F.col("n_points"), F.lit(0)).cast("long")
    return per_activity.groupBy("transportation_mode").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.avg(n).alias("avg_points"),
        F.max(n).alias("max_points"),
        F.min(n).alias("min_points"),
    )


def invalid_altitude_share(activity: DataFrame, track_point: DataFrame, invalid: int = -777) -> DataFrame:
    """Per user with points: how many carry the invalid marker or no altitude."""
    per_user = (
        _with_user(points_by_activity(track_point, invalid), activity)
        .groupBy("user_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("n_invalid").alias("n_invalid"),
            F.sum("n_null").alias("n_null"),
        )
    )
    return per_user.withColumn(
        "invalid_share", (F.col("n_invalid") + F.col("n_null")) / F.col("n_points")
    )


def users_without_points(gps_user: DataFrame, activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Users none of whose activities has a point, with their activity count."""
    with_points = track_point.where(F.col("activity_id").isNotNull()).select(
        F.col("activity_id").alias("id")
    ).distinct()
    users_with_points = activity.join(with_points, "id", "left_semi").select("user_id").distinct()
    n_acts = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_activities"))
    users = gps_user.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    return (
        users.join(users_with_points, "user_id", "left_anti")
        .join(n_acts, "user_id", "left")
        .select("user_id", F.coalesce(F.col("n_activities"), F.lit(0)).cast("long").alias("n_activities"))
    )


# Reference queries (DuckDB), default parameters. They join points to activities
# first and count afterwards, the plain formulation.
POINTS_PER_USER_SQL = """
SELECT a.user_id, count(*) AS n_points
FROM track_point t JOIN activity a ON a.id = t.activity_id GROUP BY a.user_id
"""

POINTS_PER_USER_STATS_SQL = """
SELECT round(avg(n), 4) AS avg_points, max(n) AS max_points, min(n) AS min_points
FROM (SELECT a.user_id, count(*) AS n
      FROM track_point t JOIN activity a ON a.id = t.activity_id GROUP BY a.user_id)
"""

POINTS_PER_ACTIVITY_STATS_SQL = """
SELECT transportation_mode, count(*) AS n_activities, avg(n) AS avg_points,
       max(n) AS max_points, min(n) AS min_points
FROM (SELECT a.id, a.transportation_mode,
             (SELECT count(*) FROM track_point t WHERE t.activity_id = a.id) AS n
      FROM activity a)
GROUP BY transportation_mode
"""

INVALID_ALTITUDE_SHARE_SQL = """
SELECT a.user_id, count(*) AS n_points,
       count(*) FILTER (WHERE t.altitude = -777) AS n_invalid,
       count(*) FILTER (WHERE t.altitude IS NULL) AS n_null,
       (count(*) FILTER (WHERE t.altitude = -777) + count(*) FILTER (WHERE t.altitude IS NULL))
         / count(*) AS invalid_share
FROM track_point t JOIN activity a ON a.id = t.activity_id GROUP BY a.user_id
"""

USERS_WITHOUT_POINTS_SQL = """
SELECT u.id AS user_id, (SELECT count(*) FROM activity a WHERE a.user_id = u.id) AS n_activities
FROM (SELECT DISTINCT id FROM gps_user WHERE id IS NOT NULL) u
WHERE NOT EXISTS (SELECT 1 FROM activity a JOIN track_point t ON t.activity_id = a.id
                  WHERE a.user_id = u.id)
"""
