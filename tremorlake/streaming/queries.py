"""Named queries that run a streaming job over an entire input table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.dataset import stream_table
from tremorlake.storage.scratch import new_scratch_path
from tremorlake.streaming.bursts import ActivityBursts
from tremorlake.streaming.deliveries import (
    DistinctRevisions,
    LateArrivals,
    StrongEventAlerts,
)
from tremorlake.streaming.live_mart import DailyPlaceCounts, LiveMart


def stream_latest_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a live mart from the latest revision of each delivered event."""
    return LiveMart(spark, new_scratch_path(spark, "live-mart")).drain(
        _deliveries(spark, data_dir)
    )


def stream_daily_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and place, updating the counts as revisions arrive."""
    return DailyPlaceCounts(spark, new_scratch_path(spark, "daily-counts")).drain(
        _deliveries(spark, data_dir)
    )


def stream_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries to one row per revision."""
    return DistinctRevisions(spark, new_scratch_path(spark, "revisions")).drain(
        _deliveries(spark, data_dir)
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per batch that are late relative to the update-time watermark."""
    return LateArrivals(spark, new_scratch_path(spark, "late-arrivals")).drain(
        _deliveries(spark, data_dir)
    )


def stream_strong_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised when an event reaches magnitude 5 and withdrawn when it drops back below."""
    return StrongEventAlerts(spark, new_scratch_path(spark, "alerts")).drain(
        _deliveries(spark, data_dir)
    )


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more events at one place, with gaps of at most six hours."""
    return ActivityBursts(spark, new_scratch_path(spark, "bursts")).drain(
        stream_table(spark, data_dir, "quake_catalog")
    )


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staged_rows")
