"""Column expressions shared by the jobs: distances, time differences, text cleanup."""

from trailscope.functions.geo import (
    EARTH_RADIUS_KM,
    SPHERE_RADIUS_KM,
    ecef_metres,
    haversine_km,
)
from trailscope.functions.text import split_lines, strip_ws
from trailscope.functions.time import seconds_between

__all__ = [
    "EARTH_RADIUS_KM",
    "SPHERE_RADIUS_KM",
    "ecef_metres",
    "haversine_km",
    "seconds_between",
    "split_lines",
    "strip_ws",
]
