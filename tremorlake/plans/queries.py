"""Named queries that plan downloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.epoch import timestamp_literal
from tremorlake.history.store import last_event_time
from tremorlake.plans import halving, windows
from tremorlake.sources.dataset import TODAY, read_table, load_stored_catalog
from tremorlake.sources.landing import filter_unlisted

# Plans are generated for the service's row limit and a much stricter limit for comparison.
ROW_LIMITS = (windows.SERVICE_ROW_LIMIT, 100)

_WINDOW_COLUMNS = ["window_start", "window_end", "kind", "n_events"]


def plan_backfill_windows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the download windows for a full historical backfill."""
    plan = windows.plan_backfill(
        load_stored_catalog(spark, data_dir), today, ROW_LIMITS
    )
    return plan.select("row_limit", *_WINDOW_COLUMNS, "over_limit", "path")


def plan_catch_up(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the incremental download windows from the date of the latest stored event up to today."""
    watermark = last_event_time(read_table(spark, data_dir, "quake_history"))
    plan = windows.plan_range(
        load_stored_catalog(spark, data_dir),
        watermark.date(),
        today,
        row_limits=ROW_LIMITS,
    )
    return plan.select(
        "row_limit",
        *_WINDOW_COLUMNS,
        timestamp_literal(watermark).alias("last_event_time"),
    )


def plan_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each manual reload request would fetch, or why it would fetch nothing."""
    return windows.preview_requests(
        load_stored_catalog(spark, data_dir),
        read_table(spark, data_dir, "load_requests"),
    )


def pending_windows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the backfill windows that have no landed file yet."""
    plan = windows.plan_backfill(load_stored_catalog(spark, data_dir), today)
    return filter_unlisted(plan, read_table(spark, data_dir, "landed_files")).select(
        *_WINDOW_COLUMNS, "path"
    )


def landing_gaps(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the date ranges not covered by any landed file, with their event counts."""
    return windows.find_uncovered_ranges(
        load_stored_catalog(spark, data_dir),
        read_table(spark, data_dir, "landed_files"),
        today,
    )


def split_windows_to_limit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the backfill plan with oversized windows bisected until they fit the row limit."""
    catalog = load_stored_catalog(spark, data_dir)
    return halving.bisect_oversized_windows(
        windows.plan_backfill(catalog, today, ROW_LIMITS), catalog.records
    )
