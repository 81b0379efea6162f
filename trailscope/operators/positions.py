"""Where users were at given times, between the points recorded around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.time import seconds_between
from trailscope.operators.stays import mapped_points


def positions_at_times(activity: DataFrame, track_point: DataFrame, gap_seconds: int = 360) -> DataFrame:
    """Each user's position at every full hour that lies in a recorded stretch.

    The position lies on the straight line between the user's latest point at or
    before the hour and the earliest at or after it, whatever their activities;
    of equal times the lowest id counts. Both must be less than ``gap_seconds``
    apart (at most half an hour), so only points that near to an hour take part.
    They reduce to two per activity and hour before they meet the users.
    """
    if not 0 < gap_seconds <= 1800:
        raise ValueError("gap_seconds must lie between 1 and 1800")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hours = F.floor((seconds_between(epoch, "date_time") + 1800) / 3600)
    hour = epoch + F.make_dt_interval(hours=hours.cast("int"))
    away = F.col("date_time") - F.col("at_time")
    nearest = F.expr(f"interval {int(gap_seconds)} seconds")
    near = mapped_points(track_point).withColumn("at_time", hour).where((away < nearest) & (-away < nearest))
    point = F.struct("date_time", "lat", "lon")
    before = F.when(F.col("date_time") <= F.col("at_time"), F.struct(-away, F.col("point_id").alias("id"), point.alias("point")))
    after = F.when(F.col("date_time") >= F.col("at_time"), F.struct(away, F.col("point_id").alias("id"), point.alias("point")))
    per_activity = near.groupBy("activity_id", "at_time").agg(F.min(before).alias("before"), F.min(after).alias("after"))
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    per_user = per_activity.join(owners, "activity_id").groupBy("user_id", "at_time").agg(
        F.min("before").getField("point").alias("b"), F.min("after").getField("point").alias("a")
    )
    gap = F.col("a.date_time") - F.col("b.date_time")
    passed, whole = ((F.col(c) - F.col("b.date_time")).cast("decimal(20, 6)").cast("double") for c in ("at_time", "a.date_time"))
    share = F.when(whole == 0, 0.0).otherwise(passed / whole)
    return per_user.where(gap < nearest).select(
        "user_id",
        "at_time",
        *((F.col(f"b.{c}") + (F.col(f"a.{c}") - F.col(f"b.{c}")) * share).alias(c) for c in ("lat", "lon")),
        seconds_between("b.date_time", "a.date_time").alias("gap_seconds"),
    )


POSITIONS_AT_TIMES_SQL = """
WITH points AS (SELECT a.user_id, p.date_time AS t, arg_min(p.lat, p.id) AS lat, arg_min(p.lon, p.id) AS lon
                FROM activity a JOIN track_point p ON p.activity_id = a.id
                WHERE p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180 GROUP BY ALL),
steps AS (SELECT *, lead(t) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM points WINDOW w AS (PARTITION BY user_id ORDER BY t)),
between_points AS (SELECT *, date_trunc('hour', t2) AS at_time, epoch(t2) - epoch(t) AS gap FROM steps WHERE date_trunc('hour', t2) > t AND date_trunc('hour', t2) < t2)
SELECT user_id, CAST(t AS TIMESTAMP) AS at_time, lat, lon, CAST(0 AS BIGINT) AS gap_seconds FROM points WHERE date_trunc('hour', t) = t
UNION ALL
SELECT user_id, CAST(at_time AS TIMESTAMP), lat + (lat2 - lat) * (epoch(at_time) - epoch(t)) / gap,
       lon + (lon2 - lon) * (epoch(at_time) - epoch(t)) / gap, CAST(gap AS BIGINT)
FROM between_points WHERE gap < 360
"""
