"""Maintain tables based on each event's latest revision, regardless of delivery order.

A streaming aggregation tracks the latest delivery per id. Rows are partially aggregated before the
shuffle, and only the ids in the current micro-batch are emitted. The state also tracks every event
month seen for an id, so the lookup of its existing row can be pruned to those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.epoch import (
    millis_to_date,
    truncate_to_month,
    partition_period,
)
from tremorlake.layers.models import MART, mart_rows, staging_rows
from tremorlake.layers.refresh import DEDUP_ORDER, layer_table
from tremorlake.storage.table import Partitioning, Table
from tremorlake.streaming.base import Progress, TableStream, is_batch_pending

_MART_INPUTS = [
    "properties_time",
    "properties_updated",
    "properties_type",
    "properties_mag",
    "properties_magType",
    "properties_place",
    "geometry_longitude",
    "geometry_latitude",
    "geometry_altitude",
]


class LiveMart(TableStream):
    """Maintain a mart, partitioned by event month, with one row per id whose latest revision passes its filters."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, layer_table(spark, f"{folder}/mart", MART, drafts=False)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _get_latest_deliveries(stream_df)

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        months = self.table.partitions_of(
            batch_df.select(F.explode("months").alias("time"))
        )
        self.table.merge(
            mart_rows(staging_rows(batch_df)),
            batch_df.select("id"),
            progress,
            within=months,
        )


class DailyPlaceCounts(TableStream):
    """Maintain the event count and maximum magnitude per day and place.

    A maximum cannot be retracted when a revision lowers an event's magnitude or changes its day or
    place. The events are therefore stored in a separate table, and changed partitions are re-aggregated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = Partitioning("period", partition_period(F.col("event_date")))
        super().__init__(spark, folder, Table(spark, f"{folder}/counts", partitioning))
        self.events = Table(spark, f"{folder}/events", partitioning)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _get_latest_deliveries(stream_df)

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        if is_batch_pending(self.events, progress):
            events_df = mart_rows(staging_rows(batch_df)).selectExpr(
                "id", "date(time) as event_date", "place", "mag"
            )
            periods = self.events.partitions_of(
                batch_df.select(F.explode("months").alias("event_date"))
            )
            self.events.merge(
                events_df, batch_df.select("id"), progress, within=periods
            )

        head = self.table.head()
        events_head = self.events.head()
        last_aggregated_snapshot = self.events.snapshot(
            head.notes.get("events_snapshot", 0)
        )
        changed_partitions = self.events.partitions_changed(
            last_aggregated_snapshot, events_head
        )
        grouped = self.events.rows(events_head, changed_partitions).groupBy(
            "event_date", "place"
        )
        counts_df = grouped.agg(
            F.count("*").alias("n_events"), F.max("mag").alias("max_mag")
        )
        self.table.swap(
            head,
            changed_partitions,
            counts_df,
            {**progress, "events_snapshot": events_head.number},
        )


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    latest_df = deliveries_df.groupBy("id").agg(
        F.max_by(F.struct(*_MART_INPUTS), F.struct(*DEDUP_ORDER)).alias("newest"),
        F.collect_set(
            truncate_to_month(millis_to_date(F.col("properties_time")))
        ).alias("months"),
    )
    return latest_df.select("id", "newest.*", "months")
