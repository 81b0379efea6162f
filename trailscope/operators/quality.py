"""Integrity checks and clean-up jobs over the store.

Parquet tables in Spark enforce neither keys nor NOT NULL, so these rules are
jobs over grouped aggregates. Rules that need only a scan (required columns,
coordinate range) are counted along with a key or reference rule. Reference
checks group the rows by the reference first, so the join sees one row per
activity, not one per point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.functions.time import seconds_between
from trailscope.operators.activity_stats import DESCRIPTION
from trailscope.operators.segments import successor_pairs

# Required columns of each store table.
REQUIRED = {
    "gps_user": ["id", "has_labels"],
    "activity": ["id", "start_date_time", "end_date_time"],
    "track_point": ["id", "date_days", "date_time"],
}


def _missing(table: str) -> Column:
    """Number of rows with a null in a required column."""
    return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[table]]))


def key_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """One row: ``primary_key``, the rows whose id is null or shared with another row, and the further counts."""
    per_key = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"), *(c.alias(name) for name, c in counts.items()))
    bad = F.when(F.col("id").isNull() | (F.col("n") > 1), F.col("n"))
    return per_key.agg(F.sum(bad).alias("primary_key"), *(F.sum(name).alias(name) for name in counts))


def reference_counts(child: DataFrame, reference: str, parent: DataFrame, **counts: Column) -> DataFrame:
    """One row: ``foreign_key``, the rows whose reference matches no id of ``parent``, and the further counts."""
    per_value = child.groupBy(reference).agg(F.count(F.lit(1)).alias("n"), *(c.alias(name) for name, c in counts.items()))
    known = parent.select(F.col("id").alias(reference)).distinct().withColumn("known", F.lit(True))
    orphan = F.when(F.col(reference).isNotNull() & F.col("known").isNull(), F.col("n"))
    return per_value.join(known, reference, "left").agg(F.sum(orphan).alias("foreign_key"), *(F.sum(name).alias(name) for name in counts))


def _report(table: str, counts: DataFrame) -> DataFrame:
    """One row per counted rule."""
    rules = [F.struct(F.lit(c).alias("rule"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations")) for c in counts.columns]
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*rules)))


def out_of_range() -> F.Column:
    """True when lat lies outside [-90, 90] or lon outside [-180, 180]; nulls are in range."""
    lat, lon = F.col("lat"), F.col("lon")
    return F.coalesce((lat < -90) | (lat > 90), F.lit(False)) | F.coalesce((lon < -180) | (lon > 180), F.lit(False))


def check_constraints(gps_user: DataFrame, activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Violations of key, reference, required-column and coordinate rules; nine rows.

    The points are read twice: once by id, and once by activity for all other rules.
    """
    by_activity = {"not_null": _missing("track_point"), "coordinate_range": F.count_if(out_of_range())}
    parts = [
        _report("gps_user", key_counts(gps_user, not_null=_missing("gps_user"))),
        _report("activity", key_counts(activity, not_null=_missing("activity"))),
        _report("activity", reference_counts(activity, "user_id", gps_user)),
        _report("track_point", key_counts(track_point)),
        _report("track_point", reference_counts(track_point, "activity_id", activity, **by_activity)),
    ]
    return reduce(DataFrame.unionByName, parts)


def out_of_range_points(track_point: DataFrame) -> DataFrame:
    """Track points with coordinates outside the valid ranges, as often as stored."""
    return track_point.where(out_of_range()).select("id", "activity_id", "lat", "lon")


def backward_time_steps(track_point: DataFrame) -> DataFrame:
    """Steps where the successor (next id in the activity) is recorded earlier."""
    steps = successor_pairs(track_point, ["date_time"])
    return steps.where(F.col("next_date_time") < F.col("date_time")).select(
        "activity_id",
        F.col("id").alias("point_id"),
        F.col("next_id").alias("next_point_id"),
        seconds_between("next_date_time", "date_time").alias("seconds_back"),
    )


def activity_bounds_mismatch(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """Activities whose start or end differs from their first or last point's time.

    First and last are by point id; both are found by one partial aggregate
    per activity, so only one row per activity reaches the join.
    """
    bounds = (
        track_point.where(F.col("activity_id").isNotNull())
        .groupBy("activity_id")
        .agg(
            F.min_by("date_time", "id").alias("first_point_time"),
            F.max_by("date_time", "id").alias("last_point_time"),
        )
        .withColumnRenamed("activity_id", "id")
    )
    joined = activity.join(bounds, "id", "left")
    differs = ~F.col("start_date_time").eqNullSafe(F.col("first_point_time")) | ~F.col("end_date_time").eqNullSafe(
        F.col("last_point_time")
    )
    return joined.where(differs).select(
        "id", "user_id", "start_date_time", "end_date_time", "first_point_time", "last_point_time"
    )


def dedupe_activities(activity: DataFrame) -> DataFrame:
    """One activity per group of repeats (same user, mode, start and end): the lowest id.

    The other columns are the group key itself, so the minimum id per group is
    the whole kept row; a partial aggregate copes with a group holding a large
    share of all rows.
    """
    return activity.groupBy(*DESCRIPTION).agg(F.min("id").alias("id")).select("id", *DESCRIPTION)


def points_of(track_point: DataFrame, activities: DataFrame) -> DataFrame:
    """Track points whose activity is among ``activities``."""
    keep = activities.select(F.col("id").alias("activity_id"))
    return track_point.join(keep, "activity_id", "left_semi")


# Reference queries (DuckDB).
CHECK_CONSTRAINTS_SQL = """
SELECT 'gps_user' AS table_name, 'primary_key' AS rule,
       CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT id, count(*) AS n FROM gps_user GROUP BY id)
UNION ALL SELECT 'gps_user', 'not_null', count(*) FROM gps_user WHERE id IS NULL OR has_labels IS NULL
UNION ALL SELECT 'activity', 'primary_key',
       CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT id, count(*) AS n FROM activity GROUP BY id)
UNION ALL SELECT 'activity', 'foreign_key', count(*) FROM activity a
  WHERE a.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gps_user u WHERE u.id = a.user_id)
UNION ALL SELECT 'activity', 'not_null', count(*) FROM activity
  WHERE id IS NULL OR start_date_time IS NULL OR end_date_time IS NULL
UNION ALL SELECT 'track_point', 'primary_key',
       CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT id, count(*) AS n FROM track_point GROUP BY id)
UNION ALL SELECT 'track_point', 'foreign_key', count(*) FROM track_point t
  WHERE t.activity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM activity a WHERE a.id = t.activity_id)
UNION ALL SELECT 'track_point', 'not_null', count(*) FROM track_point
  WHERE id IS NULL OR date_days IS NULL OR date_time IS NULL
UNION ALL SELECT 'track_point', 'coordinate_range', count(*) FROM track_point
  WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
"""

OUT_OF_RANGE_POINTS_SQL = """
SELECT id, activity_id, lat, lon FROM track_point
WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
"""

BACKWARD_TIME_STEPS_SQL = """
SELECT p.activity_id, p.id AS point_id, n.id AS next_point_id,
       CAST(epoch(p.date_time) - epoch(n.date_time) AS BIGINT) AS seconds_back
FROM track_point p JOIN track_point n ON n.activity_id = p.activity_id
 AND n.id = (SELECT min(x.id) FROM track_point x WHERE x.activity_id = p.activity_id AND x.id > p.id)
WHERE n.date_time < p.date_time
"""

ACTIVITY_BOUNDS_MISMATCH_SQL = """
SELECT a.id, a.user_id, a.start_date_time, a.end_date_time, b.f AS first_point_time, b.l AS last_point_time
FROM activity a LEFT JOIN (
  SELECT activity_id, arg_min(date_time, id) AS f, arg_max(date_time, id) AS l
  FROM track_point GROUP BY activity_id) b ON b.activity_id = a.id
WHERE a.start_date_time IS DISTINCT FROM b.f OR a.end_date_time IS DISTINCT FROM b.l
"""

DEDUPE_ACTIVITIES_SQL = """
SELECT * FROM activity a WHERE a.id = (
  SELECT min(b.id) FROM activity b
  WHERE b.user_id IS NOT DISTINCT FROM a.user_id
    AND b.transportation_mode IS NOT DISTINCT FROM a.transportation_mode
    AND b.start_date_time IS NOT DISTINCT FROM a.start_date_time
    AND b.end_date_time IS NOT DISTINCT FROM a.end_date_time)
"""
