"""Runnable analysis jobs: each reads the store under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with the
defaults of the analysis. Nothing is collected; the caller decides whether to
show, write or count the result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from trailscope.operators import activity_stats as acts
from trailscope.operators import modes
from trailscope.operators import movement as mv
from trailscope.operators import points as pts
from trailscope.operators import positions
from trailscope.operators import proximity as px
from trailscope.operators import quality as qa
from trailscope.operators import segments as seg
from trailscope.operators import routes, smoothing, stays, trips, zones
from trailscope.sources import loader
from trailscope.sources import store as st


def _store(spark: SparkSession, root: str) -> st.Store:
    return st.read_store(spark, root)


# ---------------------------------------------------------------- store access


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return st.table_counts(_store(spark, root))


def scan_table(spark: SparkSession, root: str, table_name: str = "track_point") -> DataFrame:
    return st.scan_table(_store(spark, root), table_name)


# ---------------------------------------------------------------- activities


def activities_per_user(spark: SparkSession, root: str) -> DataFrame:
    return acts.activities_per_user(_store(spark, root).activity)


def top_users_by_activities(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return acts.top_users_by_activities(_store(spark, root).activity, n)


def users_by_mode(spark: SparkSession, root: str, mode: str = "bus", ignore_case: bool = False) -> DataFrame:
    return acts.users_by_mode(_store(spark, root).activity, mode, ignore_case)


def top_users_by_mode_variety(spark: SparkSession, root: str, n: int = 10, ignore_case: bool = False) -> DataFrame:
    return acts.top_users_by_mode_variety(_store(spark, root).activity, n, ignore_case)


def duplicate_activities(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    return acts.duplicate_activities(_store(spark, root).activity, ignore_case)


def overnight_user_count(spark: SparkSession, root: str) -> DataFrame:
    return acts.overnight_user_count(_store(spark, root).activity)


def overnight_activities(spark: SparkSession, root: str) -> DataFrame:
    return acts.overnight_activities(_store(spark, root).activity)


def most_used_mode_per_user(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    return acts.most_used_mode_per_user(_store(spark, root).activity, ignore_case)


def mode_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return acts.mode_usage_summary(_store(spark, root).activity)


# ---------------------------------------------------------------- points


def points_per_user(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return pts.points_per_user(s.activity, s.track_point)


def points_per_user_stats(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return pts.points_per_user_stats(s.activity, s.track_point)


def points_per_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return pts.points_per_activity_stats(s.activity, s.track_point)


def invalid_altitude_share(spark: SparkSession, root: str, invalid: int = -777) -> DataFrame:
    s = _store(spark, root)
    return pts.invalid_altitude_share(s.activity, s.track_point, invalid)


def users_without_points(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return pts.users_without_points(s.gps_user, s.activity, s.track_point)


# ---------------------------------------------------------------- movement


def track_segments(spark: SparkSession, root: str, radius_km: float = seg.SPHERE_RADIUS_KM) -> DataFrame:
    return seg.track_segments(_store(spark, root).track_point, radius_km)


def daily_distance_by_user_mode(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    s = _store(spark, root)
    return mv.daily_distance_by_user_mode(s.activity, s.track_point, ignore_case=ignore_case)


def longest_daily_distance_by_mode(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    s = _store(spark, root)
    return mv.longest_daily_distance_by_mode(s.activity, s.track_point, ignore_case=ignore_case)


def user_distance_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return mv.user_distance_totals(s.activity, s.track_point)


def top_users_by_distance(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    s = _store(spark, root)
    return mv.top_users_by_distance(s.activity, s.track_point, n)


def mode_distance_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return mv.mode_distance_totals(s.activity, s.track_point)


def average_speed_by_mode(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return mv.average_speed_by_mode(s.activity, s.track_point)


def altitude_gain_per_user(spark: SparkSession, root: str, invalid: int = -777) -> DataFrame:
    s = _store(spark, root)
    return mv.altitude_gain_per_user(s.activity, s.track_point, invalid)


def top_altitude_gain(spark: SparkSession, root: str, n: int = 15, invalid: int = -777) -> DataFrame:
    s = _store(spark, root)
    return mv.top_altitude_gain(s.activity, s.track_point, n, invalid)


def recording_gaps(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    s = _store(spark, root)
    return mv.recording_gaps(s.activity, s.track_point, minutes)


def invalid_activities(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    s = _store(spark, root)
    return mv.invalid_activities(s.activity, s.track_point, minutes)


def invalid_activities_per_user(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    s = _store(spark, root)
    return mv.invalid_activities_per_user(s.activity, s.track_point, minutes)


def activity_summary(spark: SparkSession, root: str, invalid: int = -777) -> DataFrame:
    s = _store(spark, root)
    return mv.activity_summary(s.activity, s.track_point, invalid)


# ---------------------------------------------------------------- quality


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return qa.check_constraints(s.gps_user, s.activity, s.track_point)


def out_of_range_points(spark: SparkSession, root: str) -> DataFrame:
    return qa.out_of_range_points(_store(spark, root).track_point)


def backward_time_steps(spark: SparkSession, root: str) -> DataFrame:
    return qa.backward_time_steps(_store(spark, root).track_point)


def activity_bounds_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return qa.activity_bounds_mismatch(s.activity, s.track_point)


# ---------------------------------------------------------------- proximity


def adjacent_proximity_user_count(spark: SparkSession, root: str, seconds: int = 30, km: float = 50.0) -> DataFrame:
    s = _store(spark, root)
    return px.adjacent_proximity_user_count(s.activity, s.track_point, seconds, km)


def adjacent_proximity_points(spark: SparkSession, root: str, seconds: int = 30, km: float = 50.0) -> DataFrame:
    s = _store(spark, root)
    return px.adjacent_proximity_points(s.activity, s.track_point, seconds, km)


def proximity_users(spark: SparkSession, root: str, seconds: int = 30, meters: float = 50.0) -> DataFrame:
    s = _store(spark, root)
    return px.proximity_users(s.activity, s.track_point, seconds, meters)


def proximity_user_count(spark: SparkSession, root: str, seconds: int = 30, meters: float = 50.0) -> DataFrame:
    s = _store(spark, root)
    return px.proximity_user_count(s.activity, s.track_point, seconds, meters)


def proximity_pairs(spark: SparkSession, root: str, seconds: int = 30, meters: float = 50.0) -> DataFrame:
    s = _store(spark, root)
    return px.proximity_pairs(s.activity, s.track_point, seconds, meters)


# ---------------------------------------------------------------- trips


def user_daily_activity_calendar(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return trips.user_daily_activity_calendar(s.activity, s.track_point)


def trip_speed_outliers(spark: SparkSession, root: str, limits_kmh: Mapping[str, float] = trips.SPEED_LIMITS_KMH) -> DataFrame:
    s = _store(spark, root)
    return trips.trip_speed_outliers(s.activity, s.track_point, limits_kmh)


def origin_destination_flows(spark: SparkSession, root: str, cells_per_degree: int = 20) -> DataFrame:
    s = _store(spark, root)
    return trips.origin_destination_flows(s.activity, s.track_point, cells_per_degree)


# ---------------------------------------------------------------- stays, shapes and modes


def stay_points(spark: SparkSession, root: str, radius_m: float = 200.0, min_minutes: int = 20) -> DataFrame:
    s = _store(spark, root)
    return stays.stay_points(s.activity, s.track_point, radius_m, min_minutes)


def user_places(spark: SparkSession, root: str, link_m: float = 200.0) -> DataFrame:
    return stays.user_places(stay_points(spark, root), link_m)


def simplify_tracks(spark: SparkSession, root: str, tolerance_m: float = 10.0) -> DataFrame:
    return stays.simplify_tracks(_store(spark, root).track_point, tolerance_m)


def infer_transport_modes(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return modes.infer_transport_modes(s.activity, s.track_point)


def positions_at_times(spark: SparkSession, root: str, gap_seconds: int = 360) -> DataFrame:
    s = _store(spark, root)
    return positions.positions_at_times(s.activity, s.track_point, gap_seconds)


def smoothed_tracks(spark: SparkSession, root: str, smoothness: float = 25.0) -> DataFrame:
    return smoothing.smoothed_tracks(_store(spark, root).track_point, smoothness)


# ---------------------------------------------------------------- routes and zones


def similar_tracks(spark: SparkSession, root: str, max_m: float = 100.0) -> DataFrame:
    return routes.similar_tracks(_store(spark, root).track_point, max_m)


def frequent_routes(spark: SparkSession, root: str, cells_per_degree: int = 20, min_zones: int = 3, min_users: int = 2) -> DataFrame:
    s = _store(spark, root)
    return routes.frequent_routes(s.activity, s.track_point, cells_per_degree, min_zones, min_users)


def zone_hotspots(spark: SparkSession, root: str, cells_per_degree: int = 20, min_z: float = 1.96) -> DataFrame:
    return zones.zone_hotspots(_store(spark, root).track_point, cells_per_degree, min_z)


def zone_visitors(
    spark: SparkSession, root: str, first_day: str = "2008-01-01", last_day: str = "2010-12-31", cells_per_degree: int = 20, summaries: str | None = None
) -> DataFrame:
    """Users per zone in a range of days. Writes the daily summaries first, or reads those in the folder ``summaries``."""
    if summaries is None:
        s = _store(spark, root)
        summaries = f"{loader.shared_folder(spark)}/zone-visitors-{uuid.uuid4().hex}"
        zones.write_daily_visitors(zones.daily_visitors(s.activity, s.track_point, cells_per_degree), summaries)
    return zones.zone_visitors(spark, summaries, dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day))
