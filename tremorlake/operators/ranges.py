"""Range joins between dates and [window_start, window_end) windows, bucketed by month to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import truncate_to_month, month_sequence
from tremorlake.operators.skew import join_on


def explode_months(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per overlapping `month`. Empty windows get one row with a null month."""
    months = month_sequence(F.col("window_start"), F.date_sub("window_end", 1))
    return windows.withColumn("month", F.explode_outer(months))


def join_windows(df: DataFrame, day: Column, windows: DataFrame) -> DataFrame:
    """Join each row to every window containing its `day`, using the month as the join key."""
    candidates = join_on(
        df.withColumn("month", truncate_to_month(day)),
        explode_months(windows),
        ["month"],
    )
    return candidates.filter(_window_contains(day)).drop("month")


def count_events(windows: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add `n_events` to distinct windows by summing `daily_counts` (`day`, `n_that_day`)."""
    day = F.col("day")
    # Safe to broadcast: one row per calendar day is a few megabytes at most.
    joined = explode_months(windows).join(
        F.broadcast(daily_counts),
        (F.col("month") == truncate_to_month(day)) & _window_contains(day),
        "left",
    )
    return joined.groupBy(*windows.columns).agg(
        F.coalesce(F.sum("n_that_day"), F.lit(0)).alias("n_events")
    )


def _window_contains(day: Column) -> Column:
    return (day >= F.col("window_start")) & (day < F.col("window_end"))
