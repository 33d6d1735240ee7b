"""Transformations on nested event records in the service's format."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import millis_to_date, to_millis
from tremorlake.operators.shaping import conform_to_schema, flatten
from tremorlake.schema import COORDINATES, EVENT_SCHEMA, RECORD_TYPES


def flatten_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten records to the `keep` columns and the 32 event columns.

    Unknown fields are dropped and missing fields become null.
    """
    return conform_to_schema(unnest_records(records), EVENT_SCHEMA, keep)


def unnest_records(records: DataFrame) -> DataFrame:
    """Expand all nested fields and the first three coordinates into top-level columns."""
    coordinates = {
        f"geometry_{name}": F.get("geometry_coordinates", index)
        for index, name in enumerate(COORDINATES)
    }
    return flatten(records).withColumns(coordinates)


def filter_records_between(catalog: DataFrame, start: date, end: date) -> DataFrame:
    """Return the records with a UTC event time in [start, end), matching the service's response for that range."""
    event_time = F.col("properties.time")
    return catalog.filter(
        (event_time >= to_millis(start)) & (event_time < to_millis(end))
    )


def count_by_day(catalog: DataFrame) -> DataFrame:
    """Count events per calendar day as (`day`, `n_that_day`). Planning needs only these counts."""
    dated_events = catalog.filter("properties.time is not null")
    return dated_events.groupBy(
        millis_to_date(F.col("properties.time")).alias("day")
    ).agg(F.count("*").alias("n_that_day"))


def record_to_json() -> Column:
    """Serialize a record as one line of JSON, including null fields to match the service's output."""
    return F.to_json(F.struct(*RECORD_TYPES), {"ignoreNullFields": "false"})
