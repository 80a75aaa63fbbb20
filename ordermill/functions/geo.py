"""Geospatial helpers for a spherical Earth. Locations are structs of `lat` and `lng` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from ordermill.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that latitude and longitude are in range. Null and NaN do not pass."""
    return to_column(lat).between(-90, 90) & to_column(lng).between(-180, 180)


def great_circle_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two locations, or null if either is null."""
    (lat1, lng1), (lat2, lng2) = _radians(start), _radians(end)
    lng_term = cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2
    haversine = sin((lat2 - lat1) / 2) ** 2 + lng_term
    # Floating-point error can push the haversine of antipodal points just above 1.
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_KM)


def to_cartesian(location: ColumnOrName) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` in km, avoiding pole and date line edge cases."""
    lat, lng = _radians(location)
    return {
        "x": cos(lat) * cos(lng) * EARTH_RADIUS_KM,
        "y": cos(lat) * sin(lng) * EARTH_RADIUS_KM,
        "z": sin(lat) * EARTH_RADIUS_KM,
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def _radians(location: ColumnOrName) -> tuple[Column, Column]:
    location = to_column(location)
    return radians(location["lat"]), radians(location["lng"])
