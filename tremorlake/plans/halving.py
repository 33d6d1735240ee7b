"""Bisect download windows to fit the row limit, for earthquake swarms that exceed it even within a week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import millis_to_date, date_to_millis
from tremorlake.operators.ranges import join_windows
from tremorlake.operators.skew import join_on
from tremorlake.storage.scratch import Scratch, materialize

BISECTIONS_PER_PASS = 12

_SPAN_COLUMNS = ["start_ms", "end_ms"]
_COLUMNS = ["row_limit", *_SPAN_COLUMNS, "n_splits", "n_events"]
_SPLIT_CONDITION = "n_events > row_limit and end_ms - start_ms > 1"


def bisect_oversized_windows(
    plan: DataFrame, catalog: DataFrame, halvings_per_pass: int = BISECTIONS_PER_PASS
) -> DataFrame:
    """Bisect oversized windows in a `plan_windows` plan and return the final [start_ms, end_ms) with `n_splits`.

    Split points do not depend on the events, so each pass counts events in the slices produced by
    `halvings_per_pass` bisections and rolls the counts up to every intermediate window. Only events
    in slices that are still oversized need another pass. With the default of 12 bisections, four
    passes narrow centuries down to milliseconds.
    """
    plan = plan.withColumns(
        {
            "start_ms": date_to_millis(F.col("window_start")),
            "end_ms": date_to_millis(F.col("window_end")),
            "n_splits": F.lit(0).cast("long"),
        }
    )
    windows = materialize(plan)
    windows_by_pass = [windows.select(_COLUMNS)]

    events = join_windows(
        catalog.select("properties.time"),
        millis_to_date(F.col("time")),
        windows.filter(_SPLIT_CONDITION),
    )
    events = events.select("row_limit", *_SPAN_COLUMNS, "n_splits", "time")

    with Scratch(plan.sparkSession) as scratch:
        while not windows.filter(_SPLIT_CONDITION).isEmpty():
            sliced_events = scratch.keep(_assign_slices(events, halvings_per_pass))
            windows = materialize(
                _resolve_leaf_windows(sliced_events, halvings_per_pass)
            )
            windows_by_pass.append(windows)
            oversized_windows = windows.filter(_SPLIT_CONDITION).select(
                "row_limit", "start_ms", "n_splits"
            )
            events = join_on(
                sliced_events.select("row_limit", *_SPAN_COLUMNS, "time"),
                oversized_windows,
                ["row_limit", "start_ms"],
            )
    return reduce(DataFrame.unionByName, windows_by_pass).filter(
        f"not ({_SPLIT_CONDITION})"
    )


def _assign_slices(events: DataFrame, num_bisections: int) -> DataFrame:
    """Narrow each event's span to the slice containing it, preserving the original span as `whole`."""
    sliced_events = events.withColumn("whole", F.struct(*_SPAN_COLUMNS))
    for _ in range(num_bisections):
        sliced_events = sliced_events.withColumns(
            _half_containing(F.col("time"), *map(F.col, _SPAN_COLUMNS))
        )
    return sliced_events


def _resolve_leaf_windows(sliced_events: DataFrame, num_bisections: int) -> DataFrame:
    """Return the leaf windows of one pass: those within the row limit and slices that are still oversized."""
    slice_counts = sliced_events.groupBy(
        "row_limit", "whole", "n_splits", F.col("start_ms").alias("slice_start")
    ).count()

    def append_child_span(spans: Column, _: Column) -> Column:
        parent = F.element_at(spans, -1)
        child = _half_containing(
            F.col("slice_start"), parent["start_ms"], parent["end_ms"]
        )
        return F.array_append(
            spans, F.struct(*(child[name].alias(name) for name in _SPAN_COLUMNS))
        )

    initial_spans = F.array("whole").cast(
        "array<struct<start_ms: bigint, end_ms: bigint>>"
    )
    ancestor_spans = F.aggregate(
        F.array_repeat(F.lit(0), num_bisections - 1), initial_spans, append_child_span
    )
    start, end = map(F.col, _SPAN_COLUMNS)
    oversized_windows = (
        slice_counts.select("*", F.posexplode(ancestor_spans).alias("depth", "span"))
        .select("*", "span.*")
        .groupBy("row_limit", *_SPAN_COLUMNS, "n_splits", "depth")
        .agg(
            F.sum("count").alias("n_events"),
            F.sum(
                F.when(
                    F.col("slice_start") < _midpoint(start, end), F.col("count")
                ).otherwise(0)
            ).alias("n_first"),
        )
        .filter(_SPLIT_CONDITION)
    )

    def build_window_struct(
        start_ms: Column, end_ms: Column, n_events: Column
    ) -> Column:
        return F.struct(
            start_ms.alias("start_ms"),
            end_ms.alias("end_ms"),
            n_events.alias("n_events"),
        )

    child_structs = F.array(
        build_window_struct(start, _midpoint(start, end), F.col("n_first")),
        build_window_struct(
            _midpoint(start, end), end, F.col("n_events") - F.col("n_first")
        ),
    )
    child_windows = oversized_windows.select(
        "row_limit",
        "depth",
        F.expr("n_splits + depth + 1 as n_splits"),
        F.inline(child_structs),
    )
    return child_windows.filter(
        f"depth = {num_bisections - 1} or not ({_SPLIT_CONDITION})"
    ).select(_COLUMNS)


def _half_containing(time: Column, start: Column, end: Column) -> dict[str, Column]:
    midpoint = _midpoint(start, end)
    in_first_half = time < midpoint
    return {
        "start_ms": F.when(in_first_half, start).otherwise(midpoint),
        "end_ms": F.when(in_first_half, midpoint).otherwise(end),
    }


def _midpoint(start: Column, end: Column) -> Column:
    return F.shiftright(start + end, 1)
