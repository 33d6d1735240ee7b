"""Geospatial functions using a spherical Earth model.

Distances are computed between unit vectors, so the antimeridian and the poles need no
special handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(longitude: Column, latitude: Column) -> Column:
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def wrap_longitude(longitude: Column) -> Column:
    """Normalise a longitude of 180 to -180."""
    return F.when(longitude == 180, -180.0).otherwise(longitude)


def unit_vector(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Return the unit vector's x, y and z columns. Equivalent coordinates produce identical values."""
    lon = F.radians(
        F.when(F.abs(latitude) == 90, 0.0).otherwise(wrap_longitude(longitude))
    )
    lat = F.radians(latitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def vector_columns(prefix: str = "") -> list[Column]:
    """Return a vector's component columns, such as `other_x`, `other_y` and `other_z`."""
    return [F.col(prefix + axis) for axis in AXES]


def vector_to_longitude(vector: Sequence[Column]) -> Column:
    return F.degrees(F.atan2(vector[1], vector[0]))


def vector_to_latitude(vector: Sequence[Column]) -> Column:
    return F.degrees(F.atan2(vector[2], F.hypot(vector[0], vector[1])))


def squared_length(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return x * x + y * y + z * z


def squared_chord(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    """Return the squared Euclidean distance, which sorts pairs in the same order as great-circle distance."""
    return squared_length([a - b for a, b in zip(left, right, strict=True)])


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_chord_to_km(chord_squared: Column) -> Column:
    """Convert a `squared_chord` value to a great-circle distance in km."""
    half_chord = F.sqrt(chord_squared) / 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def map_cell(longitude: Column, latitude: Column, cell_size_deg: float) -> list[Column]:
    """Return the `cell_x` and `cell_y` indices on a grid of square cells `cell_size_deg` degrees wide."""
    return [
        F.floor(wrap_longitude(longitude) / cell_size_deg).alias("cell_x"),
        F.floor(latitude / cell_size_deg).alias("cell_y"),
    ]
