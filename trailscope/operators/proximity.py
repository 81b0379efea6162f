"""Which users were near each other in time and space.

Two rules are offered.

*Adjacent rule* (``adjacent_proximity_*``): sort every point of every user by
time (ties by point id). A point qualifies when its user's previous point is at
most ``seconds`` earlier, the point just before it in the global order belongs
to another user, and that point is at most ``km`` away. A global sort would
put all points in one window partition, so the order is cut into ranges by
Spark's range partitioner, and each range receives marker rows that carry in
the predecessors lying before it (see ``adjacent_proximity_points``).

*Meeting rule* (``proximity_*``): two points of different users meet when
their times differ by at most ``seconds`` and their great-circle distance is at
most ``meters``. A join on ranges alone is a nested loop, so points are keyed
by a time bucket and a cubic cell over Earth-centred coordinates. The earlier
point of a pair is copied to every cell its ``meters`` box touches and to every
bucket its time window reaches; the later point stays in its own cell and
bucket. The pair then meets on an equi-join key, where the exact test runs.
Cells and buckets are larger than the limits, so most points need few copies.
Each side is shuffled once by that key. A key holds the points of one cell
and time bucket, so its size is bounded by how many users are in one place at
one moment; Spark's adaptive skew handling splits a crowded key if one occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailscope.functions.geo import EARTH_RADIUS_KM, ecef_metres, haversine_km, haversine_sql
from trailscope.functions.time import seconds_between

# Wall-clock origin of the time buckets.
BUCKET_ORIGIN = "2000-01-01 00:00:00"
GRID_KEY = ("cx", "cy", "cz", "tb")


def _epoch_seconds(ts: str = "date_time") -> Column:
    return seconds_between(F.lit(BUCKET_ORIGIN).cast("timestamp_ntz"), F.col(ts))


def located_points(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Points with their owner: point_id, user_id, lat, lon, date_time."""
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    return track_point.join(owners, "activity_id").select(
        F.col("id").alias("point_id"), "user_id", "lat", "lon", "date_time"
    )


# ---------------------------------------------------------------- adjacent rule


def adjacent_proximity_points(
    activity: DataFrame,
    track_point: DataFrame,
    seconds: int = 30,
    km: float = 50.0,
    partitions: int | None = None,
) -> DataFrame:
    """Qualifying points of the adjacent rule with their global predecessor.

    The global order (time, point id) is cut into ``partitions`` ranges by
    Spark's range partitioner, whose sampling splits a crowded time range
    over many partitions. Each range gets marker rows for what lies before
    it: the last point of the previous non-empty range (a table of one row
    per range) and, per user present, that user's last earlier point (one row
    per range and user, found by a window over those rows per user). Two
    windows over the range, one per user, then see every predecessor.
    """
    spark = track_point.sparkSession
    n = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("date_time"), F.col("point_id")]
    ranged = (
        located_points(activity, track_point)
        .repartitionByRange(n, "date_time", "point_id")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint()  # the branches below must see the same ranges
    )
    row = F.struct("date_time", "point_id", "user_id", "lat", "lon")

    # The last row of each range, moved to the next non-empty range (n rows).
    last_per_range = ranged.groupBy("pid").agg(F.max_by(row, F.struct(*order)).alias("r"))
    ranges = Window.orderBy("pid")
    global_marks = last_per_range.select(
        F.lead("pid").over(ranges).alias("pid"), "r"
    ).where(F.col("pid").isNotNull())

    # Each user's last row in earlier ranges, for every range the user appears in.
    last_per_user = ranged.groupBy("pid", "user_id").agg(F.max_by(row, F.struct(*order)).alias("r"))
    user_marks = last_per_user.select(
        "pid", F.lag("r").over(Window.partitionBy("user_id").orderBy("pid")).alias("r")
    ).where(F.col("r").isNotNull())

    def marks(df: DataFrame, kind: str) -> DataFrame:
        return df.select("pid", "r.*", F.lit(kind).alias("kind"))

    rows = (
        ranged.select("pid", "date_time", "point_id", "user_id", "lat", "lon", F.lit("point").alias("kind"))
        .unionByName(marks(global_marks, "global"))
        .unionByName(marks(user_marks, "user"))
    )
    before = Window.partitionBy("pid").orderBy(*order, F.col("kind")).rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("pid", "user_id").orderBy(*order, F.col("kind"))
    seen = F.when(F.col("kind") != "user", F.struct("point_id", "user_id", "lat", "lon"))
    lagged = rows.select(
        "kind",
        "point_id",
        "user_id",
        "date_time",
        "lat",
        "lon",
        F.last(seen, ignorenulls=True).over(before).alias("prev"),
        F.lag("date_time").over(own).alias("own_prev_time"),
    ).where(F.col("kind") == "point")
    scored = lagged.select(
        "point_id",
        "user_id",
        F.col("prev.point_id").alias("prev_point_id"),
        F.col("prev.user_id").alias("prev_user_id"),
        haversine_km("prev.lat", "prev.lon", "lat", "lon", EARTH_RADIUS_KM).alias("distance_km"),
        seconds_between("own_prev_time", "date_time").alias("own_gap_seconds"),
    )
    return scored.where(
        (F.col("own_gap_seconds") <= F.lit(int(seconds)))
        & (F.col("prev_user_id") != F.col("user_id"))
        & (F.col("distance_km") <= F.lit(float(km)))
    )


def adjacent_proximity_user_count(
    activity: DataFrame, track_point: DataFrame, seconds: int = 30, km: float = 50.0
) -> DataFrame:
    """Number of distinct users with a point qualifying under the adjacent rule."""
    return adjacent_proximity_points(activity, track_point, seconds, km).agg(
        F.count_distinct("user_id").alias("user_count")
    )


# ---------------------------------------------------------------- meeting rule


def _cell_range(coord: Column, reach: float, edge: float) -> Column:
    lo = F.floor((coord - F.lit(reach)) / F.lit(edge)).cast("long")
    hi = F.floor((coord + F.lit(reach)) / F.lit(edge)).cast("long")
    return F.sequence(lo, hi)


def _keyed_points(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Located points with Earth-centred x, y, z in metres and the time t in seconds."""
    pts = located_points(activity, track_point).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("date_time").isNotNull()
    )
    x, y, z = ecef_metres("lat", "lon", EARTH_RADIUS_KM)
    return pts.select("point_id", "user_id", "lat", "lon", "date_time", x.alias("x"), y.alias("y"), z.alias("z"), _epoch_seconds().alias("t"))


def _at_home(points: DataFrame, edge: float, width: int) -> DataFrame:
    """Each point in its own cell and time bucket."""
    cells = {f"c{axis}": F.floor(F.col(axis) / F.lit(edge)).cast("long") for axis in "xyz"}
    return points.withColumns({**cells, "tb": F.floor(F.col("t") / F.lit(width)).cast("long")})


def _in_reach(points: DataFrame, edge: float, width: int, meters: float, earlier: int, later: int) -> DataFrame:
    """Each point in every cell within ``meters`` and every bucket from ``earlier`` seconds before to ``later`` seconds after it."""
    for axis in "xyz":
        points = points.select("*", F.explode(_cell_range(F.col(axis), meters, edge)).alias(f"c{axis}"))
    first, last = (F.floor((F.col("t") + F.lit(s)) / F.lit(width)).cast("long") for s in (-earlier, later))
    return points.select("*", F.explode(F.sequence(first, last)).alias("tb"))


def _grid(seconds: int, meters: float, cell_meters: float | None = None, bucket_seconds: int | None = None) -> tuple[float, int]:
    """Edge of the cells in metres and width of the time buckets in seconds."""
    edge = max(float(cell_meters) if cell_meters else 4.0 * float(meters), float(meters), 1.0)
    return edge, max(int(bucket_seconds) if bucket_seconds else 2 * seconds, seconds, 1)


def meetings(
    activity: DataFrame,
    track_point: DataFrame,
    seconds: int = 30,
    meters: float = 50.0,
    cell_meters: float | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Every meeting point pair once: earlier point (a) and later point (b).

    Columns: user_a, point_a, time_a, user_b, point_b, time_b, distance_m.
    Points with a null coordinate or time never meet.

    Cells default to 4 x ``meters`` and buckets to 2 x ``seconds``: an earlier
    point then lands in about 1.5 cells per axis and 1.5 buckets (about 5 keys)
    instead of 16 with the tightest grid, while a key still holds only the
    points of a small place and moment. Any sizes at or above ``meters`` and
    ``seconds`` give the same pairs.
    """
    s = int(seconds)
    edge, width = _grid(s, meters, cell_meters, bucket_seconds)
    points = _keyed_points(activity, track_point)
    home = _at_home(points, edge, width)
    probe = _in_reach(points, edge, width, float(meters), 0, s)
    key = list(GRID_KEY)
    a = probe.select(
        *key,
        F.col("point_id").alias("point_a"),
        F.col("user_id").alias("user_a"),
        F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"),
        F.col("date_time").alias("time_a"),
        F.col("t").alias("t_a"),
    )
    b = home.select(
        *key,
        F.col("point_id").alias("point_b"),
        F.col("user_id").alias("user_b"),
        F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"),
        F.col("date_time").alias("time_b"),
        F.col("t").alias("t_b"),
    )
    dt = F.col("t_b") - F.col("t_a")
    pairs = a.join(b, key).where(
        (F.col("user_a") != F.col("user_b"))
        & (dt >= 0)
        & (dt <= F.lit(s))
        & ((dt > 0) | (F.col("point_a") < F.col("point_b")))
    )
    dist_m = haversine_km("lat_a", "lon_a", "lat_b", "lon_b", EARTH_RADIUS_KM) * F.lit(1000.0)
    return pairs.select(
        "user_a", "point_a", "time_a", "user_b", "point_b", "time_b", dist_m.alias("distance_m")
    ).where(F.col("distance_m") <= F.lit(float(meters)))


def proximity_users(activity: DataFrame, track_point: DataFrame, seconds: int = 30, meters: float = 50.0) -> DataFrame:
    """Every user who met another user at some moment.

    A semi-join only asks whether another user is near, so no pairs are built.
    """
    edge, width = _grid(int(seconds), meters)
    points = _keyed_points(activity, track_point)
    asking = _in_reach(points, edge, width, float(meters), int(seconds), int(seconds)).select("user_id", "lat", "lon", "t", *GRID_KEY)
    others = _at_home(points, edge, width).select(*(F.col(c).alias(f"other_{c}") for c in ("user_id", "lat", "lon", "t", *GRID_KEY)))
    near = (
        (F.col("user_id") != F.col("other_user_id"))
        & (F.abs(F.col("t") - F.col("other_t")) <= int(seconds))
        & (haversine_km("lat", "lon", "other_lat", "other_lon", EARTH_RADIUS_KM) * 1000.0 <= float(meters))
    )
    for c in GRID_KEY:
        near = near & (F.col(c) == F.col(f"other_{c}"))
    return asking.join(others, near, "left_semi").select("user_id").distinct()


def proximity_user_count(
    activity: DataFrame, track_point: DataFrame, seconds: int = 30, meters: float = 50.0
) -> DataFrame:
    """Number of users who met another user; one row."""
    return proximity_users(activity, track_point, seconds, meters).agg(F.count(F.lit(1)).alias("user_count"))


def proximity_pairs(activity: DataFrame, track_point: DataFrame, seconds: int = 30, meters: float = 50.0) -> DataFrame:
    """Per unordered pair of users that met: meeting count and first meeting time."""
    m = meetings(activity, track_point, seconds, meters)
    return (
        m.select(
            F.least("user_a", "user_b").alias("user_a"),
            F.greatest("user_a", "user_b").alias("user_b"),
            F.least("time_a", "time_b").alias("t"),
        )
        .groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("n_meetings"), F.min("t").alias("first_meeting"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADJ = f"""
r AS (SELECT t.id AS point_id, a.user_id, t.lat, t.lon, t.date_time
      FROM track_point t JOIN activity a ON a.id = t.activity_id),
o AS (SELECT *, lag(point_id) OVER g AS prev_point_id, lag(user_id) OVER g AS prev_user_id,
             lag(lat) OVER g AS plat, lag(lon) OVER g AS plon,
             lag(date_time) OVER (PARTITION BY user_id ORDER BY date_time, point_id) AS own_prev
      FROM r WINDOW g AS (ORDER BY date_time, point_id)),
q AS (SELECT point_id, user_id, prev_point_id, prev_user_id,
             {haversine_sql('plat', 'plon', 'lat', 'lon', EARTH_RADIUS_KM)} AS distance_km,
             CAST(epoch(date_time) - epoch(own_prev) AS BIGINT) AS own_gap_seconds
      FROM o)
"""

ADJACENT_PROXIMITY_POINTS_SQL = f"""
WITH {_ADJ}
SELECT * FROM q
WHERE own_gap_seconds <= 30 AND prev_user_id <> user_id AND distance_km <= 50
"""

ADJACENT_PROXIMITY_USER_COUNT_SQL = f"""
WITH {_ADJ}
SELECT count(DISTINCT user_id) AS user_count FROM q
WHERE own_gap_seconds <= 30 AND prev_user_id <> user_id AND distance_km <= 50
"""

# Brute force: every pair of points of different users within 30 s, then the distance.
_MEET = f"""
r AS (SELECT t.id AS point_id, a.user_id, t.lat, t.lon, t.date_time
      FROM track_point t JOIN activity a ON a.id = t.activity_id
      WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL),
m AS (SELECT p.user_id AS ua, q.user_id AS ub, p.date_time AS ta, q.date_time AS tb
      FROM r p JOIN r q
        ON p.user_id <> q.user_id
       AND q.date_time BETWEEN p.date_time - INTERVAL 30 SECOND AND p.date_time + INTERVAL 30 SECOND
      WHERE {haversine_sql('p.lat', 'p.lon', 'q.lat', 'q.lon', EARTH_RADIUS_KM)} * 1000 <= 50)
"""

PROXIMITY_USERS_SQL = f"""
WITH {_MEET}
SELECT DISTINCT ua AS user_id FROM m
"""

PROXIMITY_USER_COUNT_SQL = f"""
WITH {_MEET}
SELECT count(DISTINCT ua) AS user_count FROM m
"""

# Each meeting appears twice in m (both orders); keep the order with ua < ub.
PROXIMITY_PAIRS_SQL = f"""
WITH {_MEET}
SELECT ua AS user_a, ub AS user_b, count(*) AS n_meetings, min(least(ta, tb)) AS first_meeting
FROM m WHERE ua < ub GROUP BY ua, ub
"""
