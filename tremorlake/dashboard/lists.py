"""Event and place lists for the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.epoch import timestamp_literal, truncate_to_month, to_millis
from tremorlake.layers.models import build_mart_view, filter_known_places
from tremorlake.layers.refresh import MONTH_COLUMN
from tremorlake.operators.shaping import with_column_evaluated_once
from tremorlake.operators.skew import join_on


@dataclass(frozen=True)
class EventFilter:
    """Optional dashboard filters. The time range is [start, end) and both magnitude bounds are inclusive."""

    start: datetime | None = None
    end: datetime | None = None
    places: Sequence[str] | None = None
    mag_types: Sequence[str] | None = None
    min_mag: float | None = None
    max_mag: float | None = None

    def on_mart(self, mart: DataFrame) -> DataFrame:
        """Return the matching mart rows, pruning month partitions by time range if the mart is materialized."""
        month = (
            F.col(MONTH_COLUMN)
            if MONTH_COLUMN in mart.columns
            else truncate_to_month(F.col("time"))
        )
        if self.start is not None:
            mart = mart.filter(
                (F.col("time") >= timestamp_literal(self.start))
                & (month >= truncate_to_month(timestamp_literal(self.start)))
            )
        if self.end is not None:
            mart = mart.filter(
                (F.col("time") < timestamp_literal(self.end))
                & (month <= truncate_to_month(timestamp_literal(self.end)))
            )
        if self.mag_types is not None:
            mart = mart.filter(F.col("mag_type").isin(list(self.mag_types)))
        if self.min_mag is not None:
            mart = mart.filter(F.col("mag") >= self.min_mag)
        if self.max_mag is not None:
            mart = mart.filter(F.col("mag") <= self.max_mag)
        if self.places is not None:
            mart = with_column_evaluated_once(mart, "place", F.col("place")).filter(
                F.col("place").isin(list(self.places))
            )
        return mart.drop(MONTH_COLUMN)

    def on_history(self, history: DataFrame) -> DataFrame:
        """Compute the matching mart rows directly from the history, pushing the time range down to the scan."""
        if self.start is not None:
            history = history.filter(F.col("properties_time") >= to_millis(self.start))
        if self.end is not None:
            history = history.filter(F.col("properties_time") <= to_millis(self.end))
        return self.on_mart(build_mart_view(history))


def top_places(mart: DataFrame, size: int = 20, strong_mag: float = 5.0) -> DataFrame:
    """Return the top places by earthquake count and each one's share of all earthquakes with a known place."""
    # The rollup's grand total sorts first, so it is kept by the limit and serves as the share denominator.
    totals = (
        filter_known_places(mart.filter("type = 'earthquake'"))
        .rollup("place")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("mag") >= strong_mag).alias("n_strong"),
            F.max("mag").alias("max_mag"),
        )
    )
    sort_keys = [F.desc("n_events"), F.asc_nulls_first("place")]
    rank_window = Window.orderBy(*sort_keys)
    ranked = (
        totals.orderBy(*sort_keys)
        .limit(size + 1)
        .select(
            (F.row_number().over(rank_window) - 1).cast("long").alias("position"),
            "*",
            (F.col("n_events") / F.first("n_events").over(rank_window)).alias("share"),
        )
    )
    return ranked.filter("position > 0")


def strongest_per_year(mart: DataFrame, size: int = 10) -> DataFrame:
    """Return each year's top `size` events by magnitude. Each task shuffles only its local top rows per year."""
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("mag"), "time", "id", F.asc_nulls_last("place")
    )
    ranked = mart.filter("mag is not null").withColumn(
        "position", F.row_number().over(rank_window)
    )
    top_events = ranked.filter(F.col("position") <= size)
    return top_events.select(
        "year", F.col("position").cast("long"), "id", "time", "mag", "place"
    )


def place_year_over_year(mart: DataFrame) -> DataFrame:
    """Return each place's yearly event count, its ratio to the previous year and its rank within the year."""
    counts = (
        filter_known_places(mart)
        .groupBy("place", "year")
        .agg(F.count("*").alias("n_events"))
    )
    previous_year_window = (
        Window.partitionBy("place").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_counts = counts.withColumn(
        "n_year_before",
        F.coalesce(F.sum("n_events").over(previous_year_window), F.lit(0)),
    )
    yoy_counts = yoy_counts.withColumn(
        "growth", F.try_divide("n_events", "n_year_before")
    )

    # Rank the distinct counts and join back: a year can have any number of places but few distinct counts.
    rank_window = (
        Window.partitionBy("year")
        .orderBy(F.desc("n_events"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    year_rank = (F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1).alias(
        "year_rank"
    )
    ranks = (
        counts.groupBy("year", "n_events").count().select("year", "n_events", year_rank)
    )
    return join_on(yoy_counts, ranks, ["year", "n_events"])
