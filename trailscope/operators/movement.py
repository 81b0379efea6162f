"""Distance, speed, climb and recording-gap analyses over track segments.

Plan shape shared by these jobs: points are shuffled once by (activity, id
block) for the successor search (:mod:`trailscope.operators.segments`); the
segments are aggregated per activity (or per activity and day) with a partial
aggregate, so only one row per activity and task moves on; those rows are
joined to the activity table for ``user_id`` and mode, and the final grouping
runs over them. Where only labelled activities matter, a semi-join drops the
other points before the successor search sorts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.geo import SPHERE_RADIUS_KM, haversine_km, haversine_sql
from trailscope.functions.time import seconds_between
from trailscope.operators.activity_stats import mode_column, plain_string, ranked
from trailscope.operators.segments import segments_of, successor_pairs, track_segments


def _owners(activity: DataFrame) -> DataFrame:
    return activity.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")


def _labelled(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("transportation_mode").isNotNull())


# ---------------------------------------------------------------- distances


def daily_distance_by_user_mode(
    activity: DataFrame, track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM, ignore_case: bool = False
) -> DataFrame:
    """Kilometres per (user, mode, day) over labelled activities.

    A segment counts for the calendar date of its first point, even when it
    crosses midnight. With ``ignore_case``, modes differing only in case or
    accents are one mode.
    """
    labelled = _labelled(activity)
    per_activity_day = (
        segments_of(track_point, labelled, radius_km)
        .groupBy("activity_id", F.to_date("date_time").alias("travel_date"))
        .agg(F.sum("distance_km").alias("km"))
    )
    owners = labelled.select(F.col("id").alias("activity_id"), "user_id", mode_column(ignore_case))
    daily = (
        per_activity_day.join(owners, "activity_id")
        .groupBy("user_id", "transportation_mode", "travel_date")
        .agg(F.sum("km").alias("total_km"))
    )
    return daily.select("user_id", plain_string(), "travel_date", "total_km") if ignore_case else daily


def longest_daily_distance_by_mode(
    activity: DataFrame, track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM, ignore_case: bool = False
) -> DataFrame:
    """Per mode, the user with the longest single-day distance, and that distance.

    Ties go to the smallest user id: the minimum of (-km, user_id) per mode is
    a plain aggregate, so no window or sort over the daily rows is needed.
    """
    daily = daily_distance_by_user_mode(activity, track_point, radius_km, ignore_case).where(
        F.col("total_km").isNotNull()
    )
    best = daily.groupBy(mode_column(ignore_case)).agg(
        F.min(F.struct((-F.col("total_km")).alias("neg_km"), F.col("user_id").alias("user_id"))).alias("best")
    )
    return best.select(
        plain_string() if ignore_case else "transportation_mode",
        F.col("best.user_id").alias("user_id"),
        (-F.col("best.neg_km")).alias("max_distance"),
    )


def _segment_totals_by_activity(segments: DataFrame) -> DataFrame:
    return segments.groupBy("activity_id").agg(
        F.sum("distance_km").alias("km"),
        F.count(F.lit(1)).alias("n_segments"),
        F.sum("gap_seconds").alias("seconds"),
    )


def user_distance_totals(activity: DataFrame, track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM) -> DataFrame:
    """Per user with a segment: kilometres, segment count and summed gap seconds."""
    per_activity = _segment_totals_by_activity(track_segments(track_point, radius_km))
    return (
        per_activity.join(_owners(activity), "activity_id")
        .groupBy("user_id")
        .agg(
            F.sum("km").alias("total_km"),
            F.sum("n_segments").alias("n_segments"),
            F.sum("seconds").alias("total_seconds"),
        )
    )


def top_users_by_distance(
    activity: DataFrame, track_point: DataFrame, n: int = 15, radius_km: float = SPHERE_RADIUS_KM
) -> DataFrame:
    """The ``n`` users with the most kilometres, ties by user id."""
    totals = user_distance_totals(activity, track_point, radius_km).where(F.col("total_km").isNotNull())
    return ranked(totals.select("user_id", "total_km"), n, F.desc("total_km"), F.asc("user_id"))


def mode_distance_totals(activity: DataFrame, track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM) -> DataFrame:
    """Per mode (null its own row): kilometres and distinct users, over activities with a segment."""
    per_activity = _segment_totals_by_activity(track_segments(track_point, radius_km))
    return (
        per_activity.join(_owners(activity), "activity_id")
        .groupBy("transportation_mode")
        .agg(F.sum("km").alias("total_km"), F.count_distinct("user_id").alias("n_users"))
    )


def average_speed_by_mode(activity: DataFrame, track_point: DataFrame, radius_km: float = SPHERE_RADIUS_KM) -> DataFrame:
    """Moving speed per mode over segments with a positive gap and a distance."""
    labelled = _labelled(activity)
    moving = segments_of(track_point, labelled, radius_km).where(
        (F.col("gap_seconds") > 0) & F.col("distance_km").isNotNull()
    )
    per_activity = moving.groupBy("activity_id").agg(
        F.sum("distance_km").alias("km"), F.sum(F.col("gap_seconds") / F.lit(3600.0)).alias("hours")
    )
    return (
        per_activity.join(_owners(labelled), "activity_id")
        .groupBy("transportation_mode")
        .agg(F.sum("km").alias("total_km"), F.sum("hours").alias("total_hours"))
        .withColumn("avg_kmh", F.col("total_km") / F.col("total_hours"))
    )


# ---------------------------------------------------------------- altitude


def altitude_gain_by_activity(track_point: DataFrame, invalid: int = -777) -> DataFrame:
    """Per activity with a remaining point: summed upward steps between remaining points.

    Points whose altitude equals ``invalid`` are dropped first, so a step
    bridges them; a null altitude stays and makes both of its steps add 0.
    An activity's last point has no step and contributes 0, so an activity with
    a single remaining point still gets a row.
    """
    kept = track_point.where(F.col("activity_id").isNotNull() & ~F.col("altitude").eqNullSafe(F.lit(invalid)))
    step = F.greatest(F.coalesce(F.col("next_altitude") - F.col("altitude"), F.lit(0)), F.lit(0))
    return successor_pairs(kept, ["altitude"], keep_last=True).groupBy("activity_id").agg(F.sum(step).cast("long").alias("altitude_gain"))


def altitude_gain_per_user(activity: DataFrame, track_point: DataFrame, invalid: int = -777) -> DataFrame:
    """Total climb per user in the stored unit; users with no remaining point are absent."""
    return (
        altitude_gain_by_activity(track_point, invalid)
        .join(_owners(activity), "activity_id")
        .groupBy("user_id")
        .agg(F.sum("altitude_gain").cast("long").alias("altitude_gain"))
    )


def top_altitude_gain(activity: DataFrame, track_point: DataFrame, n: int = 15, invalid: int = -777) -> DataFrame:
    """The ``n`` users with the largest climb, ties by user id."""
    return ranked(altitude_gain_per_user(activity, track_point, invalid), n, F.desc("altitude_gain"), F.asc("user_id"))


# ---------------------------------------------------------------- recording gaps


def long_gap_seconds(minutes: int) -> int:
    """Smallest gap whose whole minutes, truncated, exceed ``minutes``."""
    return (minutes + 1) * 60


def recording_gaps(activity: DataFrame, track_point: DataFrame, minutes: int = 5) -> DataFrame:
    """Every step whose gap to the successor has more than ``minutes`` whole minutes.

    Truncating minutes means a gap is long from ``(minutes + 1) * 60`` seconds
    on: 360 s with the default, while 359 s is not long.
    """
    gaps = track_segments(track_point).where(F.col("gap_seconds") >= F.lit(long_gap_seconds(minutes)))
    return gaps.join(_owners(activity), "activity_id").select(
        "user_id", "activity_id", "point_id", "next_point_id", "gap_seconds"
    )


def invalid_activities(activity: DataFrame, track_point: DataFrame, minutes: int = 5) -> DataFrame:
    """Activities with at least one long gap: how many and the longest."""
    return (
        recording_gaps(activity, track_point, minutes)
        .groupBy("activity_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_gaps"), F.max("gap_seconds").alias("max_gap_seconds"))
    )


def invalid_activities_per_user(activity: DataFrame, track_point: DataFrame, minutes: int = 5) -> DataFrame:
    """Per user, the number of distinct activities with a long gap."""
    return (
        invalid_activities(activity, track_point, minutes)
        .groupBy("user_id")
        .agg(F.count_distinct("activity_id").alias("invalid_activities"))
    )


# ---------------------------------------------------------------- profile


def activity_summary(
    activity: DataFrame, track_point: DataFrame, invalid: int = -777, radius_km: float = SPHERE_RADIUS_KM
) -> DataFrame:
    """One profile row per activity with points: size, length, distance, climb, longest pause.

    Size, length and pauses come from one pass over the points with their
    successors, climb from another over those with a valid altitude; only one
    row per activity meets in the joins.
    """
    pts = track_point.where(F.col("activity_id").isNotNull())
    steps = successor_pairs(pts, ["date_time", "lat", "lon"], keep_last=True)
    moves = steps.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        seconds_between(F.min_by("date_time", "id"), F.max_by("date_time", "id")).alias("duration_seconds"),
        F.sum(haversine_km("lat", "lon", "next_lat", "next_lon", radius_km)).alias("km"),
        F.max(seconds_between("date_time", "next_date_time")).alias("max_gap_seconds"),
    )
    climb = altitude_gain_by_activity(pts, invalid)
    return (
        moves.join(climb, "activity_id", "left")
        .join(_owners(activity), "activity_id")
        .select(
            "activity_id",
            "user_id",
            "transportation_mode",
            "n_points",
            "duration_seconds",
            F.coalesce(F.col("km"), F.lit(0.0)).alias("distance_km"),
            F.coalesce(F.col("altitude_gain"), F.lit(0)).cast("long").alias("altitude_gain"),
            "max_gap_seconds",
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SEG = f"""
seg AS (
  SELECT p.activity_id, p.date_time, n.date_time AS next_date_time,
         {haversine_sql('p.lat', 'p.lon', 'n.lat', 'n.lon', SPHERE_RADIUS_KM)} AS distance_km,
         CAST(epoch(n.date_time) - epoch(p.date_time) AS BIGINT) AS gap_seconds,
         p.id AS point_id, n.id AS next_point_id
  FROM track_point p
  JOIN track_point n ON n.activity_id = p.activity_id
   AND n.id = (SELECT min(x.id) FROM track_point x WHERE x.activity_id = p.activity_id AND x.id > p.id))
"""

DAILY_DISTANCE_BY_USER_MODE_SQL = f"""
WITH {_SEG}
SELECT a.user_id, a.transportation_mode, CAST(s.date_time AS DATE) AS travel_date,
       sum(s.distance_km) AS total_km
FROM seg s JOIN activity a ON a.id = s.activity_id
WHERE a.transportation_mode IS NOT NULL
GROUP BY 1, 2, 3
"""

LONGEST_DAILY_DISTANCE_BY_MODE_SQL = f"""
WITH {_SEG},
daily AS (
  SELECT a.user_id, a.transportation_mode, CAST(s.date_time AS DATE) AS d, sum(s.distance_km) AS km
  FROM seg s JOIN activity a ON a.id = s.activity_id
  WHERE a.transportation_mode IS NOT NULL GROUP BY 1, 2, 3)
SELECT transportation_mode, user_id, km AS max_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY transportation_mode ORDER BY km DESC, user_id) AS rk
  FROM daily WHERE km IS NOT NULL) WHERE rk = 1
"""

USER_DISTANCE_TOTALS_SQL = f"""
WITH {_SEG}
SELECT a.user_id, sum(s.distance_km) AS total_km, count(*) AS n_segments,
       CAST(sum(s.gap_seconds) AS BIGINT) AS total_seconds
FROM seg s JOIN activity a ON a.id = s.activity_id GROUP BY a.user_id
"""

TOP_USERS_BY_DISTANCE_SQL = f"""
WITH {_SEG},
tot AS (SELECT a.user_id, sum(s.distance_km) AS total_km
        FROM seg s JOIN activity a ON a.id = s.activity_id GROUP BY a.user_id)
SELECT CAST(row_number() OVER (ORDER BY total_km DESC, user_id) AS INTEGER) AS rank, user_id, total_km
FROM tot WHERE total_km IS NOT NULL ORDER BY rank LIMIT 15
"""

MODE_DISTANCE_TOTALS_SQL = f"""
WITH {_SEG}
SELECT a.transportation_mode, sum(s.distance_km) AS total_km, count(DISTINCT a.user_id) AS n_users
FROM seg s JOIN activity a ON a.id = s.activity_id GROUP BY a.transportation_mode
"""

AVERAGE_SPEED_BY_MODE_SQL = f"""
WITH {_SEG}
SELECT a.transportation_mode, sum(s.distance_km) AS total_km, sum(s.gap_seconds / 3600.0) AS total_hours,
       sum(s.distance_km) / sum(s.gap_seconds / 3600.0) AS avg_kmh
FROM seg s JOIN activity a ON a.id = s.activity_id
WHERE a.transportation_mode IS NOT NULL AND s.gap_seconds > 0 AND s.distance_km IS NOT NULL
GROUP BY a.transportation_mode
"""

_GAIN = """
kept AS (SELECT t.*, a.user_id FROM track_point t JOIN activity a ON a.id = t.activity_id
         WHERE t.altitude IS DISTINCT FROM -777),
steps AS (SELECT user_id, activity_id,
                 greatest(coalesce(altitude - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id), 0), 0)
                   AS gain
          FROM kept)
"""

ALTITUDE_GAIN_PER_USER_SQL = f"""
WITH {_GAIN}
SELECT user_id, CAST(sum(gain) AS BIGINT) AS altitude_gain FROM steps GROUP BY user_id
"""

TOP_ALTITUDE_GAIN_SQL = f"""
WITH {_GAIN},
per_user AS (SELECT user_id, CAST(sum(gain) AS BIGINT) AS altitude_gain FROM steps GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY altitude_gain DESC, user_id) AS INTEGER) AS rank, user_id, altitude_gain
FROM per_user ORDER BY rank LIMIT 15
"""

RECORDING_GAPS_SQL = f"""
WITH {_SEG}
SELECT a.user_id, s.activity_id, s.point_id, s.next_point_id, s.gap_seconds
FROM seg s JOIN activity a ON a.id = s.activity_id WHERE s.gap_seconds >= 360
"""

INVALID_ACTIVITIES_SQL = f"""
WITH {_SEG}
SELECT s.activity_id, a.user_id, count(*) AS n_gaps, max(s.gap_seconds) AS max_gap_seconds
FROM seg s JOIN activity a ON a.id = s.activity_id WHERE s.gap_seconds >= 360
GROUP BY s.activity_id, a.user_id
"""

# The plain reading of "more than 5 minutes": the next point by id follows six
# minutes later or more, so the difference truncated to minutes exceeds five.
INVALID_ACTIVITIES_PER_USER_SQL = """
WITH pauses AS (
  SELECT activity_id,
         lead(date_time) OVER (PARTITION BY activity_id ORDER BY id) - date_time >= INTERVAL 6 MINUTE AS long_pause
  FROM track_point),
paused AS (SELECT activity_id FROM pauses GROUP BY activity_id HAVING bool_or(long_pause))
SELECT user_id, count(*) AS invalid_activities
FROM activity WHERE id IN (SELECT activity_id FROM paused) GROUP BY user_id
"""

ACTIVITY_SUMMARY_SQL = f"""
WITH {_SEG},
pts AS (SELECT activity_id, count(*) AS n_points,
               CAST(epoch(arg_max(date_time, id)) - epoch(arg_min(date_time, id)) AS BIGINT) AS duration_seconds
        FROM track_point GROUP BY activity_id),
sg AS (SELECT activity_id, sum(distance_km) AS km, max(gap_seconds) AS max_gap FROM seg GROUP BY activity_id),
kept AS (SELECT * FROM track_point WHERE altitude IS DISTINCT FROM -777),
gain AS (SELECT activity_id, sum(g) AS gain FROM (
           SELECT activity_id,
                  greatest(coalesce(altitude - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id), 0), 0) AS g
           FROM kept) GROUP BY activity_id)
SELECT a.id AS activity_id, a.user_id, a.transportation_mode, p.n_points, p.duration_seconds,
       coalesce(sg.km, 0.0) AS distance_km, CAST(coalesce(gain.gain, 0) AS BIGINT) AS altitude_gain,
       sg.max_gap AS max_gap_seconds
FROM activity a JOIN pts p ON p.activity_id = a.id
LEFT JOIN sg ON sg.activity_id = a.id LEFT JOIN gain ON gain.activity_id = a.id
"""
