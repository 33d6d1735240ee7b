"""Named dashboard queries, computed directly from the history table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.dashboard import charts, lists, maps
from tremorlake.functions.places import place_name, place_origin
from tremorlake.layers.models import MART, build_mart_view
from tremorlake.layers.refresh import layer_table
from tremorlake.sources.dataset import read_table
from tremorlake.storage.scratch import new_scratch_path
from tremorlake.storage.table import Table

DEFAULT_FILTER = lists.EventFilter(
    start=datetime(2023, 7, 15),
    end=datetime(2024, 1, 10),
    places=("california",),
    mag_types=("ml", "md"),
    min_mag=1.5,
    max_mag=5.0,
)


def current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the current history without persisting any layer."""
    return build_mart_view(read_table(spark, data_dir, "quake_history"))


def normalise_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct place string in the history to the region name shown on the dashboard."""
    raw_places = (
        read_table(spark, data_dir, "quake_history")
        .select("properties_place")
        .distinct()
    )
    origins = raw_places.withColumn(
        "place_orig", place_origin(F.col("properties_place"))
    )
    return origins.withColumn("place", place_name(F.col("place_orig")))


def place_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each place rule matches, and how many of them end up without a place."""
    return charts.rule_coverage(current_mart(spark, data_dir))


def dash_filter(
    spark: SparkSession, data_dir: str, wanted: lists.EventFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return events filtered by time, place, magnitude type and magnitude."""
    return wanted.on_history(read_table(spark, data_dir, "quake_history"))


def dash_filter_stored_mart(
    spark: SparkSession, data_dir: str, wanted: lists.EventFilter = DEFAULT_FILTER
) -> DataFrame:
    """Write the mart partitioned by event month, then read the `dash_filter` result with partition pruning."""
    mart = layer_table(spark, new_scratch_path(spark, "mart"), MART, drafts=False)
    mart.overwrite(current_mart(spark, data_dir))
    return wanted.on_mart(mart.scan(mart.published()))


def dash_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 places by earthquake count."""
    return lists.top_places(current_mart(spark, data_dir))


def dash_strongest_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 events by magnitude for each year."""
    return lists.strongest_per_year(current_mart(spark, data_dir))


def dash_place_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly event counts per place, with year-over-year growth and rank within the year."""
    return lists.place_year_over_year(current_mart(spark, data_dir))


def dash_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly event counts since 1950, with a rolling 12-month total."""
    return charts.monthly_trend(current_mart(spark, data_dir))


def dash_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-of-week distribution for each event type."""
    return charts.weekday_shares(current_mart(spark, data_dir))


def dash_magnitude_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each magnitude type."""
    return charts.magnitude_stats_by_type(current_mart(spark, data_dir))


def dash_magnitude_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude distribution for shallow, intermediate and deep events."""
    return charts.magnitude_depth_bands(current_mart(spark, data_dir))


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of magnitude for each place."""
    return charts.magnitude_quantiles(current_mart(spark, data_dir))


def dash_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of totals over the four filter dimensions."""
    totals = Table(spark, new_scratch_path(spark, "filter-totals"))
    totals.overwrite(charts.filter_totals(current_mart(spark, data_dir)))
    return totals.read()


def dash_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a place's event count spiked relative to the previous 30 days."""
    return charts.detect_activity_spikes(current_mart(spark, data_dir))


def dash_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into map grid cells at three zoom levels."""
    return maps.map_cells(current_mart(spark, data_dir))


def sample_events_for_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample for the point map that includes every strong event."""
    return maps.sample_points(current_mart(spark, data_dir))
