"""Convert event coordinates to points on the unit sphere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import has_valid_coordinates, unit_vector


def extract_epicentres(catalog: DataFrame, *required_properties: str) -> DataFrame:
    """Return each event's id, `required_properties` and unit vector (x, y, z).

    Events with invalid coordinates or a null required property are dropped.
    """
    longitude = F.get("geometry.coordinates", 0)
    latitude = F.get("geometry.coordinates", 1)
    events = catalog.filter(has_valid_coordinates(longitude, latitude))
    for name in required_properties:
        events = events.filter(f"properties.{name} is not null")
    position = (
        value.alias(axis) for axis, value in unit_vector(longitude, latitude).items()
    )
    return events.select(
        "id", *(f"properties.{name}" for name in required_properties), *position
    )
