"""Staging, warehouse and mart models, each derived from the previous layer, starting from the history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import timestamp_literal, millis_to_timestamp, to_millis
from tremorlake.functions.places import place_name, place_origin
from tremorlake.operators.shaping import with_column_evaluated_once
from tremorlake.schema import VERSION_COLUMNS

# Catalog coverage before this date is too incomplete for the dashboard.
MART_START = datetime(1950, 1, 1)


def staging_rows(history: DataFrame) -> DataFrame:
    """Return all versions, with epoch milliseconds converted to timestamps and column names in snake case."""
    timestamp_cols = {
        name: millis_to_timestamp(F.col(name))
        for name in ("properties_time", "properties_updated")
    }
    return history.withColumns(timestamp_cols).withColumnRenamed(
        "properties_magType", "properties_mag_type"
    )


def warehouse_rows(staging: DataFrame) -> DataFrame:
    """Return the current versions, without the versioning columns."""
    return staging.filter("is_valid").drop(*VERSION_COLUMNS)


def mart_rows(warehouse: DataFrame) -> DataFrame:
    """Return events since 1950 for the dashboard, with calendar columns and the region name."""
    event_time = F.col("properties_time")
    events_df = warehouse.filter(event_time >= timestamp_literal(MART_START))
    return events_df.withColumn(
        "place_orig", place_origin(F.col("properties_place"))
    ).select(
        "id",
        event_time.alias("time"),
        F.year(event_time).cast("long").alias("year"),
        F.month(event_time).cast("long").alias("month"),
        F.dayofweek(event_time).cast("long").alias("day_of_week"),
        F.col("properties_updated").alias("updated"),
        F.col("properties_type").alias("type"),
        *(
            F.col(f"geometry_{name}").alias(name)
            for name in ("latitude", "longitude", "altitude")
        ),
        F.col("properties_mag").alias("mag"),
        F.col("properties_mag_type").alias("mag_type"),
        place_name(F.col("place_orig")).alias("place"),
        "place_orig",
    )


def build_mart_view(history: DataFrame) -> DataFrame:
    """Build the mart as a view of the history, in a single scan with no shuffle or materialization."""
    # Filter on the raw epoch values so the predicate is pushed down to the Parquet scan.
    filtered_df = history.filter(F.col("properties_time") >= to_millis(MART_START))
    return mart_rows(warehouse_rows(staging_rows(filtered_df)))


def filter_known_places(events_df: DataFrame) -> DataFrame:
    """Return the events whose `place` is neither null nor empty."""
    return with_column_evaluated_once(events_df, "place", F.col("place")).filter(
        "place != ''"
    )


@dataclass(frozen=True)
class Layer:
    """A materialized model and the columns covered by its `not_null` and `unique` checks.

    `takes` is a SQL predicate that filters upstream rows before an incremental run picks the latest version per id.
    """

    name: str
    model: Callable[[DataFrame], DataFrame]
    time_column: str
    updated_column: str
    not_null: tuple[str, ...] = ("id",)
    unique: str | None = "id"
    takes: str = "true"


STAGING = Layer(
    "staging",
    staging_rows,
    "properties_time",
    "properties_updated",
    not_null=("id", "valid_from", "hash_value"),
    unique=None,
)
WAREHOUSE = Layer(
    "warehouse",
    warehouse_rows,
    "properties_time",
    "properties_updated",
    takes="is_valid",
)
MART = Layer("mart", mart_rows, "time", "updated")
LAYERS = (STAGING, WAREHOUSE, MART)
