"""Event service interface used for planning and loading, with a table-backed implementation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.epoch import millis_to_date
from tremorlake.operators.ranges import count_events, join_windows
from tremorlake.sources.catalog import (
    count_by_day,
    record_to_json,
    filter_records_between,
)
from tremorlake.sources.landing import LandingZone

# The service's row limit per request, its earliest date, and the date from which its records become dense.
SERVICE_ROW_LIMIT = 20_000
CATALOG_START = date(1568, 1, 1)
MONTHLY_FROM = date(1950, 1, 1)


class Service(Protocol):
    """Interface for counting and landing events in UTC date windows [window_start, window_end)."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by this service."""

    def within(self, start: date, end: date) -> Service:
        """Return an equivalent service that may assume all windows fall within [start, end)."""

    def count(self, windows: DataFrame) -> DataFrame:
        """Add an `n_events` column to `windows`, which must be distinct."""

    def land(self, zone: LandingZone, windows: DataFrame) -> None:
        """Land all `n_events` of each window, regardless of size, using its `path` and `landed_at`."""


@dataclass(frozen=True)
class StoredCatalog:
    """A `Service` backed by a table of nested records, one per event."""

    records: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    def within(self, start: date, end: date) -> StoredCatalog:
        return StoredCatalog(filter_records_between(self.records, start, end))

    def count(self, windows: DataFrame) -> DataFrame:
        return count_events(windows, count_by_day(self.records))

    def land(self, zone: LandingZone, windows: DataFrame) -> None:
        # Plan size depends on the date range, not the event count. Collect it so one scan serves all windows.
        windows = windows.select("window_start", "window_end", "path", "landed_at")
        plan = windows.toArrow()
        if not plan.num_rows:
            return
        windows = self.spark.createDataFrame(plan, windows.schema)
        filtered_catalog = self.within(
            min(plan["window_start"].to_pylist()), max(plan["window_end"].to_pylist())
        )
        windowed_records = join_windows(
            filtered_catalog.records, millis_to_date(F.col("properties.time")), windows
        )
        # Uncompressed JSON would be many times larger than the source table.
        zone.land(
            windows,
            windowed_records.select("path", record_to_json().alias("line")),
            compress=True,
        )
