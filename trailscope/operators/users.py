"""One report row per user, put together from the per-user analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.operators import activity_stats as acts
from trailscope.operators import movement as mv
from trailscope.operators import points as pts
from trailscope.operators import proximity as px

COUNTS = ("n_activities", "n_points", "n_modes", "n_repeated", "n_overnight", "n_invalid")
FLAGS = ("took_bus", "met_others")


def user_report(gps_user: DataFrame, activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """What the standard analyses say about each user, users without activities included.

    Counts are 0 and flags false where an analysis has no row for a user; climb,
    longest day and main mode are null there. Each analysis gives at most one
    row per user, and all of them meet in one grouping instead of a join each.
    """

    def rows_of(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    daily = mv.daily_distance_by_user_mode(activity, track_point)
    answers = [
        gps_user.select(F.col("id").alias("user_id"), "has_labels"),
        acts.activities_per_user(activity),
        pts.points_per_user(activity, track_point),
        acts.users_by_mode(activity).withColumn("took_bus", F.lit(True)),
        acts.mode_variety(activity),
        rows_of(acts.duplicate_activities(activity), "n_repeated"),
        rows_of(acts.overnight_activities(activity), "n_overnight"),
        px.proximity_users(activity, track_point).withColumn("met_others", F.lit(True)),
        mv.altitude_gain_per_user(activity, track_point),
        daily.groupBy("user_id").agg(F.max("total_km").alias("longest_day_km")),
        mv.invalid_activities_per_user(activity, track_point).withColumnRenamed("invalid_activities", "n_invalid"),
        acts.most_used_mode_per_user(activity).select("user_id", F.col("transportation_mode").alias("main_mode")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers)
    names = [
        "has_labels", "n_activities", "n_points", "took_bus", "n_modes", "n_repeated", "n_overnight",
        "met_others", "altitude_gain", "longest_day_km", "n_invalid", "main_mode",
    ]
    report = together.groupBy("user_id").agg(*(F.max(name).alias(name) for name in names))
    defaults = dict.fromkeys(COUNTS, 0) | dict.fromkeys(FLAGS, False)
    return report.na.fill(defaults).select("user_id", *names)
