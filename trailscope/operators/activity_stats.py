"""Analyses over the activity table alone.

All of them are grouped aggregations that Spark runs as a partial (map-side)
aggregate, one shuffle by the grouping key and a final aggregate. A user that
holds a large share of the activities is combined on each mapper first, so the
shuffle carries one row per user and partition, not one per activity.
Rankings sort only the aggregated rows and add a user-id tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailscope.functions.time import seconds_between


# Collation for comparing modes while ignoring case and accents ('Bus', 'bus', 'bús').
CASE_INSENSITIVE = "UNICODE_CI_AI"


def mode_column(ignore_case: bool = False, name: str = "transportation_mode") -> Column:
    """The mode column, compared exactly or, with ``ignore_case``, case- and accent-insensitively.

    Comparing under a collation costs Parquet filter pushdown on that column.
    """
    col = F.col(name)
    return F.collate(col, CASE_INSENSITIVE).alias(name) if ignore_case else col


def plain_string(name: str = "transportation_mode") -> Column:
    """A collated string column back in the default (binary) collation."""
    return F.collate(F.col(name), "UTF8_BINARY").alias(name)


def ranked(df: DataFrame, n: int, *order) -> DataFrame:
    """First ``n`` rows of ``df`` by ``order``, with ``rank`` 1..n as an int.

    ``orderBy().limit()`` becomes a top-k on each partition followed by a
    merge of at most ``n`` rows per partition; the numbering window then runs
    over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def activities_per_user(activity: DataFrame) -> DataFrame:
    """Number of activity rows of each user (repeats included)."""
    return activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_activities"))


def top_users_by_activities(activity: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` users with the most activities, ties by user id."""
    return ranked(activities_per_user(activity), n, F.desc("n_activities"), F.asc("user_id"))


def users_by_mode(activity: DataFrame, mode: str = "bus", ignore_case: bool = False) -> DataFrame:
    """Distinct users having an activity whose mode equals ``mode`` (exactly by default)."""
    return activity.where(mode_column(ignore_case) == F.lit(mode)).select("user_id").distinct()


def mode_variety(activity: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Number of distinct non-null modes per user."""
    return (
        activity.where(F.col("transportation_mode").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct(mode_column(ignore_case)).alias("n_modes"))
    )


def top_users_by_mode_variety(activity: DataFrame, n: int = 10, ignore_case: bool = False) -> DataFrame:
    """The ``n`` users with the most distinct modes, ties by user id."""
    return ranked(mode_variety(activity, ignore_case), n, F.desc("n_modes"), F.asc("user_id"))


DESCRIPTION = ["user_id", "transportation_mode", "start_date_time", "end_date_time"]


def duplicate_activities(activity: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Activity descriptions (user, mode, start, end) stated more than once.

    Grouping treats two nulls as equal, so unlabelled repeats are found too.
    """
    keys = ["user_id", mode_column(ignore_case), "start_date_time", "end_date_time"]
    out = activity.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    return out.select("user_id", plain_string(), "start_date_time", "end_date_time", "n_copies") if ignore_case else out


def _overnight(activity: DataFrame) -> DataFrame:
    return activity.where(F.to_date("end_date_time") > F.to_date("start_date_time"))


def overnight_user_count(activity: DataFrame) -> DataFrame:
    """Number of users with an activity ending on a later calendar date; one row."""
    return _overnight(activity).agg(F.count_distinct("user_id").alias("user_count"))


def overnight_activities(activity: DataFrame) -> DataFrame:
    """Overnight activities with their wall-clock duration in seconds."""
    return _overnight(activity).select(
        "id",
        "user_id",
        "transportation_mode",
        seconds_between("start_date_time", "end_date_time").alias("duration"),
    )


def most_used_mode_per_user(activity: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Each user's most frequent non-null mode; ties go to the smallest mode.

    The choice is a plain aggregate: the minimum of (-count, mode) per user,
    so no window and no second sort is needed.
    """
    counts = (
        activity.where(F.col("transportation_mode").isNotNull())
        .groupBy("user_id", mode_column(ignore_case))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("transportation_mode").alias("mode"))).alias("best")
    )
    return best.select(
        "user_id",
        F.collate(F.col("best.mode"), "UTF8_BINARY").alias("transportation_mode") if ignore_case
        else F.col("best.mode").alias("transportation_mode"),
        (-F.col("best.neg_n")).alias("n_activities"),
    )


def mode_usage_summary(activity: DataFrame) -> DataFrame:
    """Per mode (null its own row): activities, users and total recorded seconds."""
    return activity.groupBy("transportation_mode").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum(seconds_between("start_date_time", "end_date_time")).alias("total_seconds"),
    )


# Reference queries (DuckDB) for the analyses above, with default parameters.
ACTIVITIES_PER_USER_SQL = """
SELECT user_id, count(*) AS n_activities FROM activity GROUP BY user_id
"""

TOP_USERS_BY_ACTIVITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_activities DESC, user_id) AS INTEGER) AS rank,
       user_id, n_activities
FROM (SELECT user_id, count(*) AS n_activities FROM activity GROUP BY user_id)
ORDER BY rank LIMIT 15
"""

USERS_BY_MODE_SQL = """
SELECT DISTINCT user_id FROM activity WHERE transportation_mode = 'bus'
"""

TOP_USERS_BY_MODE_VARIETY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_modes DESC, user_id) AS INTEGER) AS rank,
       user_id, n_modes
FROM (SELECT user_id, count(DISTINCT transportation_mode) AS n_modes FROM activity
      WHERE transportation_mode IS NOT NULL GROUP BY user_id)
ORDER BY rank LIMIT 10
"""

DUPLICATE_ACTIVITIES_SQL = """
SELECT user_id, transportation_mode, start_date_time, end_date_time, count(*) AS n_copies
FROM activity GROUP BY user_id, transportation_mode, start_date_time, end_date_time
HAVING count(*) > 1
"""

OVERNIGHT_USER_COUNT_SQL = """
SELECT count(DISTINCT user_id) AS user_count FROM activity
WHERE CAST(end_date_time AS DATE) > CAST(start_date_time AS DATE)
"""

OVERNIGHT_ACTIVITIES_SQL = """
SELECT id, user_id, transportation_mode,
       CAST(epoch(end_date_time) - epoch(start_date_time) AS BIGINT) AS duration
FROM activity WHERE CAST(end_date_time AS DATE) > CAST(start_date_time AS DATE)
"""

MOST_USED_MODE_PER_USER_SQL = """
SELECT user_id, transportation_mode, n_activities FROM (
  SELECT user_id, transportation_mode, count(*) AS n_activities,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, transportation_mode) AS rk
  FROM activity WHERE transportation_mode IS NOT NULL
  GROUP BY user_id, transportation_mode) WHERE rk = 1
"""

MODE_USAGE_SUMMARY_SQL = """
SELECT transportation_mode, count(*) AS n_activities, count(DISTINCT user_id) AS n_users,
       CAST(sum(epoch(end_date_time) - epoch(start_date_time)) AS BIGINT) AS total_seconds
FROM activity GROUP BY transportation_mode
"""
