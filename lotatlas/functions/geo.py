"""Coordinates, distances and map projections."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
# Maximum latitude of the square Web Mercator map.
MERCATOR_LIMIT = 85.0511


def is_located(
    lat: ColumnOrName = "latitude", lng: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are non-null."""
    return as_column(lat).isNotNull() & as_column(lng).isNotNull()


def is_valid_coordinate(
    lat: ColumnOrName = "latitude", lng: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are non-null and within range. NaN is invalid."""
    return (
        is_located(lat, lng)
        & as_column(lat).between(-90, 90)
        & as_column(lng).between(-180, 180)
    )


def distance_m(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the great-circle (haversine) distance in metres, which is exactly 0 for equal coordinates."""
    sin_half_dlat = F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlng = F.sin(F.radians(as_column(lng2) - as_column(lng1)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_half_dlng, 2)
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def to_cartesian(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return an earth-centred (x, y, z) struct in metres, which avoids edge cases at the poles and the antimeridian."""
    parallel_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return F.struct(
        (parallel_radius * F.cos(F.radians(lng))).alias("x"),
        (parallel_radius * F.sin(F.radians(lng))).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_M).alias("z"),
    )


def chord_length_m(arc_m: float) -> float:
    """Convert the great-circle distance `arc_m` to the straight-line chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def mercator_x(lng: ColumnOrName) -> Column:
    """Return the normalized Web Mercator x coordinate, from 0 (west) to 1 (east)."""
    return (as_column(lng) + 180) / 360


def mercator_y(lat: ColumnOrName) -> Column:
    """Return the normalized Web Mercator y coordinate, from 0 (north) to 1 (south)."""
    clamped = F.radians(
        F.greatest(F.least(lat, F.lit(MERCATOR_LIMIT)), F.lit(-MERCATOR_LIMIT))
    )
    return (1 - F.log(F.tan(math.pi / 4 + clamped / 2)) / math.pi) / 2


def mercator_x_to_longitude(x: ColumnOrName) -> Column:
    """Convert a normalized Web Mercator x coordinate to longitude. Inverse of `mercator_x`."""
    return as_column(x) * 360 - 180


def mercator_y_to_latitude(y: ColumnOrName) -> Column:
    """Convert a normalized Web Mercator y coordinate to latitude. Inverse of `mercator_y`."""
    return F.degrees(F.atan(F.sinh((1 - as_column(y) * 2) * math.pi)))
