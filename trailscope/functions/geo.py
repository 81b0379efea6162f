"""Great-circle distance and Earth-centred coordinates as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius (km) used by the segment distances; it is the radius of the
# spherical distance function of common SQL engines.
SPHERE_RADIUS_KM = 6370.986
# Mean Earth radius (km) used by the proximity rules.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = SPHERE_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2); a above 1 is taken as 1;
    d = 2·R·asin(√a). A null coordinate gives null. The clamp is written with
    ``when`` because ``least(1, a)`` would turn a null into 1.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlon * half_dlon
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def ecef_metres(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres on a sphere of the given radius.

    A chord is never longer than its arc, so two points within d metres along
    the sphere are within d metres on every axis. Grid cells over these
    coordinates therefore never lose a close pair, at the poles or across the
    antimeridian alike.
    """
    lat, lon = _col(lat), _col(lon)
    r = F.lit(radius_km * 1000.0)
    rlat, rlon = F.radians(lat), F.radians(lon)
    return (
        r * F.cos(rlat) * F.cos(rlon),
        r * F.cos(rlat) * F.sin(rlon),
        r * F.sin(rlat),
    )


# The same distance in DuckDB SQL, for reference queries. Placeholders are
# column expressions; the radius is in km.
HAVERSINE_SQL = (
    "(2.0 * {r} * asin(sqrt(CASE WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END)))"
)
HAVERSINE_A_SQL = (
    "sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2)"
    " + cos(radians({lat1})) * cos(radians({lat2}))"
    " * sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2)"
)


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float) -> str:
    """Render the haversine distance as a DuckDB SQL expression."""
    a = HAVERSINE_A_SQL.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)
    return HAVERSINE_SQL.format(r=repr(float(radius_km)), a=a)
