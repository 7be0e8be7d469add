"""Geospatial expressions for latitude and longitude coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapmart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

Position = tuple[ColumnOrName, ColumnOrName]


def is_valid_position(position: Position) -> Column:
    """Check that latitude and longitude are in range. NaN is invalid."""
    latitude, longitude = map(as_column, position)
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def has_gps_fix(position: Position) -> Column:
    """Check that a position is valid and not (0, 0), which card readers report when they have no GPS fix."""
    latitude, longitude = map(as_column, position)
    return is_valid_position(position) & ((latitude != 0) | (longitude != 0))


def haversine_distance_m(start: Position, end: Position) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    lat_1, lon_1, lat_2, lon_2 = map(F.radians, (*start, *end))
    haversine = (
        F.sin((lat_2 - lat_1) / 2) ** 2
        + F.cos(lat_1) * F.cos(lat_2) * F.sin((lon_2 - lon_1) / 2) ** 2
    )
    # Clamp to 1, since floating-point error can push the sum above it for near-antipodal points.
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_m(position: Position) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z) in metres."""
    latitude, longitude = map(F.radians, position)
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return (
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )
