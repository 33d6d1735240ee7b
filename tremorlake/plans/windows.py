"""Split date ranges into download windows [window_start, window_end) sized for the service's row limit.

Planning uses only the service's event counts, so plan size scales with the date range, not the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions.epoch import date_literal
from tremorlake.functions.feed_names import (
    FILE_NAME_PATTERN,
    try_parse_date,
    parse_window_from_path,
    window_path,
)
from tremorlake.operators.ranges import explode_months
from tremorlake.operators.shaping import create_single_row_df
from tremorlake.sources.service import (
    CATALOG_START,
    MONTHLY_FROM,
    SERVICE_ROW_LIMIT,
    Service,
)

_DAYS_PER_WEEK = 7
_DEFAULT_ROW_LIMITS = (SERVICE_ROW_LIMIT,)


def plan_backfill(
    service: Service, today: date, row_limits: Sequence[int] = _DEFAULT_ROW_LIMITS
) -> DataFrame:
    """Plan a full backfill: one window for the sparse early centuries, then months or weeks up to `today`."""
    early_range = create_date_range(
        service.spark, CATALOG_START, MONTHLY_FROM, by_month=False
    )
    return plan_windows(
        service,
        early_range.union(create_date_range(service.spark, MONTHLY_FROM, today)),
        row_limits,
    )


def plan_range(
    service: Service,
    start: date,
    end: date,
    by_month: bool = True,
    row_limits: Sequence[int] = _DEFAULT_ROW_LIMITS,
) -> DataFrame:
    """Plan the download windows for [start, end)."""
    return plan_windows(
        service.within(start, end),
        create_date_range(service.spark, start, end, by_month),
        row_limits,
    )


def plan_windows(
    service: Service, ranges: DataFrame, row_limits: Sequence[int] = _DEFAULT_ROW_LIMITS
) -> DataFrame:
    """Build one plan per `row_limit`, listing each window's `kind`, `n_events`, `over_limit` flag and `path`.

    Ranges with `by_month` set are split into 'month' windows, and months over the limit are replaced
    by 'week' windows. Any other range becomes one 'single' window.
    """
    over_limit = F.col("n_events") > F.col("row_limit")
    by_month = F.col("by_month")
    candidates = service.count(split_by_month(ranges))
    candidates = candidates.withColumn(
        "row_limit", F.explode(F.lit(list(row_limits)).cast("array<long>"))
    )

    unsplit = candidates.filter(~(by_month & over_limit)).withColumn(
        "kind", F.when(by_month, "month").otherwise("single")
    )
    weeks = service.count(
        split_by_week(candidates.filter(by_month & over_limit).drop("n_events"))
    )
    windows = unsplit.unionByName(weeks.withColumn("kind", F.lit("week")))
    path = window_path(F.col("window_start"), F.col("window_end"), by_month)
    return windows.withColumns({"over_limit": over_limit, "path": path}).drop(
        "by_month"
    )


def create_date_range(
    spark: SparkSession, start: date, end: date, by_month: bool = True
) -> DataFrame:
    """Create a single-row date range DataFrame for `plan_windows`."""
    return create_single_row_df(
        spark,
        window_start=date_literal(start),
        window_end=date_literal(end),
        by_month=F.lit(by_month),
    )


def parse_requested_ranges(requests: DataFrame) -> DataFrame:
    """Parse user-entered requests into date ranges, setting `is_valid` to false if either date is invalid."""
    ranges = requests.withColumns(
        {
            "window_start": try_parse_date(F.col("start_date")),
            "window_end": try_parse_date(F.col("end_date")),
            "by_month": F.coalesce("split_time", F.lit(True)),
        }
    )
    return ranges.withColumn(
        "is_valid", F.expr("window_start is not null and window_end is not null")
    )


def preview_requests(service: Service, requests: DataFrame) -> DataFrame:
    """Return each request's windows with event counts, or one 'invalid' or 'empty' row if it has none."""
    ranges = parse_requested_ranges(requests)
    valid_ranges = ranges.filter("is_valid").select(
        "request_id", "window_start", "window_end", "by_month"
    )
    windows = service.count(split_by_month(valid_ranges))
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("window_start").isNull(), "empty")
        .otherwise("planned")
    )
    request_windows = ranges.select("request_id", "is_valid").join(
        windows, "request_id", "left"
    )
    return request_windows.select(
        "request_id", status.alias("status"), "window_start", "window_end", "n_events"
    )


def find_uncovered_ranges(
    service: Service, listing: DataFrame, today: date
) -> DataFrame:
    """Return the date ranges before `today` not covered by any listed file name, with their event counts."""
    start, end = (
        try_parse_date(text)
        for text in parse_window_from_path(F.col("path"), FILE_NAME_PATTERN)
    )
    covered = listing.select(start.alias("start"), end.alias("end"))
    covered = covered.filter(
        (F.col("start") < F.col("end")) & (F.col("start") < date_literal(today))
    )
    # Add an empty sentinel range at `today` so that a trailing gap is detected.
    sentinel = create_single_row_df(
        listing.sparkSession, start=date_literal(today), end=date_literal(today)
    )
    by_start_day = (
        covered.union(sentinel).groupBy("start").agg(F.max("end").alias("end"))
    )

    max_previous_end = F.max("end").over(
        Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = by_start_day.select(
        F.greatest(max_previous_end, date_literal(CATALOG_START)).alias("window_start"),
        F.col("start").alias("window_end"),
    )
    return service.count(gaps.filter("window_start < window_end")).selectExpr(
        "window_start as gap_start",
        "window_end as gap_end",
        "cast(datediff(window_end, window_start) as bigint) as n_days",
        "n_events",
    )


def split_by_month(ranges: DataFrame) -> DataFrame:
    """Split `by_month` ranges at month boundaries, dropping empty or reversed ones. Other ranges pass through."""
    month = F.col("month")
    monthly_windows = explode_months(ranges.filter("by_month")).filter(
        month.isNotNull()
    )
    monthly_windows = monthly_windows.withColumns(
        {
            "window_start": F.greatest("window_start", month),
            "window_end": F.least("window_end", F.add_months(month, 1)),
        }
    )
    return monthly_windows.drop("month").unionByName(ranges.filter("not by_month"))


def split_by_week(windows: DataFrame) -> DataFrame:
    """Split each window into seven-day windows aligned to its start date; the last one may be shorter."""
    start = F.col("window_start")
    end = F.col("window_end")
    offset = F.col("offset")
    offsets = F.sequence(F.lit(0), F.datediff(end, start) - 1, F.lit(_DAYS_PER_WEEK))
    week_start = F.date_add(start, offset)
    week_bounds = {
        "window_start": week_start,
        "window_end": F.least(end, F.date_add(week_start, _DAYS_PER_WEEK)),
    }
    return (
        windows.withColumn("offset", F.explode(offsets))
        .withColumns(week_bounds)
        .drop("offset")
    )
