"""Run one store analysis chosen by name, with keyword parameters.

``ANALYSES`` names every analysis over the store; ``run_named_analysis``
looks the name up and passes the parameters on, so a scheduler or a command
line can run any of them from configuration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailscope.plans import analyses as an

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "table_counts": an.table_counts,
    "scan_table": an.scan_table,
    "activities_per_user": an.activities_per_user,
    "top_users_by_activities": an.top_users_by_activities,
    "users_by_mode": an.users_by_mode,
    "top_users_by_mode_variety": an.top_users_by_mode_variety,
    "duplicate_activities": an.duplicate_activities,
    "overnight_user_count": an.overnight_user_count,
    "overnight_activities": an.overnight_activities,
    "most_used_mode_per_user": an.most_used_mode_per_user,
    "mode_usage_summary": an.mode_usage_summary,
    "points_per_user": an.points_per_user,
    "points_per_user_stats": an.points_per_user_stats,
    "points_per_activity_stats": an.points_per_activity_stats,
    "invalid_altitude_share": an.invalid_altitude_share,
    "users_without_points": an.users_without_points,
    "track_segments": an.track_segments,
    "daily_distance_by_user_mode": an.daily_distance_by_user_mode,
    "longest_daily_distance_by_mode": an.longest_daily_distance_by_mode,
    "user_distance_totals": an.user_distance_totals,
    "top_users_by_distance": an.top_users_by_distance,
    "mode_distance_totals": an.mode_distance_totals,
    "average_speed_by_mode": an.average_speed_by_mode,
    "altitude_gain_per_user": an.altitude_gain_per_user,
    "top_altitude_gain": an.top_altitude_gain,
    "recording_gaps": an.recording_gaps,
    "invalid_activities": an.invalid_activities,
    "invalid_activities_per_user": an.invalid_activities_per_user,
    "activity_summary": an.activity_summary,
    "user_daily_activity_calendar": an.user_daily_activity_calendar,
    "trip_speed_outliers": an.trip_speed_outliers,
    "origin_destination_flows": an.origin_destination_flows,
    "stay_points": an.stay_points,
    "user_places": an.user_places,
    "simplify_tracks": an.simplify_tracks,
    "infer_transport_modes": an.infer_transport_modes,
    "positions_at_times": an.positions_at_times,
    "smoothed_tracks": an.smoothed_tracks,
    "similar_tracks": an.similar_tracks,
    "frequent_routes": an.frequent_routes,
    "zone_hotspots": an.zone_hotspots,
    "zone_visitors": an.zone_visitors,
    "adjacent_proximity_user_count": an.adjacent_proximity_user_count,
    "adjacent_proximity_points": an.adjacent_proximity_points,
    "proximity_users": an.proximity_users,
    "proximity_user_count": an.proximity_user_count,
    "proximity_pairs": an.proximity_pairs,
    "check_constraints": an.check_constraints,
    "out_of_range_points": an.out_of_range_points,
    "backward_time_steps": an.backward_time_steps,
    "activity_bounds_mismatch": an.activity_bounds_mismatch,
}


def run_named_analysis(spark: SparkSession, root: str, name: str = "top_users_by_activities", **params) -> DataFrame:
    """Run the analysis ``name`` over the store under ``root`` with ``params``."""
    if name not in ANALYSES:
        raise ValueError(f"unknown analysis {name!r}; choose one of {sorted(ANALYSES)}")
    return ANALYSES[name](spark, root, **params)
