"""Detect swarms and aftershock sequences by sessionizing closely spaced events at each place."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions.epoch import (
    MS_PER_HOUR,
    millis_to_date,
    floor_div,
    partition_period,
    millis_to_timestamp,
)
from tremorlake.functions.places import place_name, place_origin
from tremorlake.layers.models import filter_known_places
from tremorlake.operators.skew import join_on
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import Partitioning, Table
from tremorlake.streaming.base import Progress, TableStream


class ActivityBursts(TableStream):
    """Detect activity bursts in a stream of nested event records.

    Spark's session windows require a watermark, which would drop late events. Instead, every session,
    however short, is stored as a time interval, and new events are merged into the intervals for
    their place. Events in the same time bucket of width `max_pause_ms` always share a session, so
    they are pre-aggregated, which reduces even the busiest place to a few rows per day.

    Sessions are partitioned by the period in which they end. A micro-batch skips partitions that are
    too old to merge with its earliest event, and rewrites only those with sessions near its events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause_ms: int = 6 * MS_PER_HOUR,
        min_events: int = 5,
    ):
        partitioning = Partitioning(
            "period", partition_period(millis_to_date(F.col("last")))
        )
        super().__init__(spark, folder, Table(spark, f"{folder}/runs", partitioning))
        self.max_pause_ms = max_pause_ms
        self.min_events = min_events

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.filter("properties.time is not null")
        events_df = timestamped_df.withColumn(
            "origin", place_origin(F.col("properties.place"))
        )
        return filter_known_places(
            events_df.withColumn("place", place_name(F.col("origin")))
        ).selectExpr(
            "place",
            "properties.time as first",
            "properties.time as last",
            "1L as n_events",
            "properties.mag as max_mag",
        )

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        intervals_df = _merge_spans(
            batch_df.groupBy("place", floor_div(F.col("first"), self.max_pause_ms))
        )
        if not self.table.exists():
            self.table.append(self._runs(intervals_df), progress)
            return

        bounds_df = batch_df.groupBy("place").agg(
            (F.min("first") - self.max_pause_ms).alias("earliest"),
            (F.max("last") + self.max_pause_ms).alias("latest"),
        )
        head = self.table.head()
        earliest = F.min("earliest")
        first_period, start_ms, end_ms = bounds_df.agg(
            partition_period(millis_to_date(earliest)), earliest, F.max("latest")
        ).first()
        periods = {
            period
            for period in self.table.partitions(head)
            if first_period and period >= first_period
        }
        in_range_df = self.table.scan(head, periods).filter(
            (F.col("last") >= start_ms) & (F.col("first") <= end_ms)
        )
        overlap_df = materialize(
            join_on(in_range_df, bounds_df, ["place"]).filter(
                "last >= earliest and first <= latest"
            )
        )
        sessions_df = self._runs(
            intervals_df.union(overlap_df.select(intervals_df.columns))
        )
        self.table.merge_into(
            head,
            self.table.partitions_of(overlap_df),
            sessions_df,
            overlap_df.select("place", "first"),
            progress,
        )

    def read(self) -> DataFrame:
        time_cols = (
            millis_to_timestamp(F.col(bound)).alias(f"{bound}_time")
            for bound in ("first", "last")
        )
        bursts_df = super().read().filter(F.col("n_events") >= self.min_events)
        return bursts_df.select("place", *time_cols, "n_events", "max_mag")

    def _runs(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("place").orderBy("first")
        gap_ms = F.col("first") - F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals_df = intervals_df.withColumn(
            "after_pause", gap_ms > self.max_pause_ms
        )
        return _merge_spans(
            intervals_df.withColumn(
                "run", F.count_if("after_pause").over(window)
            ).groupBy("place", "run")
        )


def _merge_spans(grouped: GroupedData) -> DataFrame:
    agg_funcs = {"first": F.min, "last": F.max, "n_events": F.sum, "max_mag": F.max}
    return grouped.agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    ).select("place", *agg_funcs)
