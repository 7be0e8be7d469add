"""Spatial joins by great-circle distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.functions.geo import Position, to_cartesian_m, haversine_distance_m

_CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")


def join_within_radius(
    points: DataFrame,
    point_position: Position,
    places: DataFrame,
    place_position: Position,
    radius_m: float,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the places at most ``radius_m`` away, adding their ``distance_m``.

    Uses a 3D Cartesian grid, so the poles and the antimeridian need no special handling. Each place is
    replicated to the cells its radius overlaps (at most eight) and each point maps to one cell, giving an
    equi-join that matches each pair once. The two inputs must not share any column names.
    """
    padded_radius_m = radius_m + 0.01
    cell_size_m = 2 * padded_radius_m
    for cell_column, coord in zip(_CELL_COLUMNS, to_cartesian_m(place_position)):
        cell_indices = F.sequence(
            F.floor((coord - padded_radius_m) / cell_size_m),
            F.floor((coord + padded_radius_m) / cell_size_m),
        )
        places = places.withColumn(cell_column, F.explode(cell_indices))
    same_cell = [
        F.col(cell_column) == F.floor(coord / cell_size_m)
        for cell_column, coord in zip(_CELL_COLUMNS, to_cartesian_m(point_position))
    ]
    distance = haversine_distance_m(point_position, place_position)
    return (
        points.join(places, [*same_cell, distance <= radius_m], how)
        .withColumn("distance_m", distance)
        .drop(*_CELL_COLUMNS)
    )
