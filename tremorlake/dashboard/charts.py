"""Chart datasets. Each aggregates the events once before applying any window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.places import count_place_rules, place_name, place_rule
from tremorlake.layers.models import MART_START, filter_known_places
from tremorlake.operators.shaping import create_single_row_df

# Inclusive lower bounds of the intermediate and deep depth classes, in km.
INTERMEDIATE_MIN_DEPTH_KM = 70
DEEP_MIN_DEPTH_KM = 300

_WEEKDAYS = range(1, 8)


def magnitude_band(mag: Column) -> Column:
    """Round a magnitude down to a multiple of 0.5."""
    return F.floor(mag * 2) / 2


def monthly_trend(mart: DataFrame) -> DataFrame:
    """Return gap-filled monthly event counts and magnitude statistics since 1950, with a rolling 12-month total."""
    month_index = ((F.col("year") - MART_START.year) * 12 + F.col("month") - 1).alias(
        "busy_month"
    )
    stats = mart.groupBy(month_index).agg(
        F.count("*").alias("n"), F.avg("mag").alias("avg"), F.max("mag").alias("max")
    )

    # The aggregation leaves one row per non-empty month. Explode each row to fill the gap before it.
    gap_start = F.lag("busy_month", default=-1).over(Window.orderBy("busy_month")) + 1
    months = (
        stats.withColumn("first", gap_start)
        .withColumn("number", F.explode(F.sequence("first", "busy_month")))
        .selectExpr(
            "number",
            f"{MART_START.year} + number div 12 as year",
            "number % 12 + 1 as month",
            "if(number = busy_month, n, 0) as n_events",
            "if(number = busy_month, avg, null) as avg_mag",
            "if(number = busy_month, max, null) as max_mag",
        )
    )
    rolling_window = Window.orderBy("number").rowsBetween(-11, 0)
    return months.withColumn(
        "n_last_12_months", F.sum("n_events").over(rolling_window)
    ).drop("number")


def weekday_shares(mart: DataFrame) -> DataFrame:
    """Return each event type's count and share by day of week (Sunday = 1)."""
    weekday_counts = F.array(
        *(F.count_if(F.col("day_of_week") == day) for day in _WEEKDAYS)
    )
    counts_by_type = mart.groupBy("type").agg(
        weekday_counts.alias("per_day"), F.count("*").alias("n_all")
    )
    return counts_by_type.select(
        "*", F.posexplode("per_day").alias("index", "n_events")
    ).selectExpr(
        "type", "index + 1L as day_of_week", "n_events", "n_events / n_all as share"
    )


def magnitude_stats_by_type(mart: DataFrame) -> DataFrame:
    """Return counts and min, mean and max magnitude per magnitude type. Type names are not normalized."""
    return mart.groupBy("mag_type").agg(
        F.count("*").alias("n_events"),
        F.count("mag").alias("n_with_mag"),
        F.min("mag").alias("min_mag"),
        F.avg("mag").alias("avg_mag"),
        F.max("mag").alias("max_mag"),
    )


def magnitude_depth_bands(mart: DataFrame) -> DataFrame:
    """Count events per depth class and half-magnitude band, with a cumulative count at or above each band."""
    depth = F.col("altitude")
    depth_class = (
        F.when(depth.isNull(), "unknown")
        .when(depth < INTERMEDIATE_MIN_DEPTH_KM, "shallow")
        .when(depth < DEEP_MIN_DEPTH_KM, "intermediate")
        .otherwise("deep")
    )
    band_counts = (
        mart.filter("mag is not null")
        .groupBy(
            depth_class.alias("depth_class"),
            magnitude_band(F.col("mag")).alias("mag_from"),
        )
        .agg(F.count("*").alias("n_events"))
    )
    cumulative_window = Window.partitionBy("depth_class").orderBy(F.desc("mag_from"))
    return band_counts.withColumn(
        "n_at_least", F.sum("n_events").over(cumulative_window)
    )


def magnitude_quantiles(
    mart: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Return approximate magnitude percentiles per place, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "mag", [percentile / 100 for percentile in percentiles], accuracy
    )
    stats = (
        mart.filter("mag is not null")
        .groupBy("place")
        .agg(F.count("*").alias("n_events"), quantiles.alias("mags"))
    )
    percentile = F.get(F.lit(list(percentiles)), "index").cast("long").alias("percent")
    return stats.select("*", F.posexplode("mags").alias("index", "mag")).select(
        "place", percentile, "n_events", "mag"
    )


def filter_totals(mart: DataFrame) -> DataFrame:
    """Return totals for every filter combination. `rolled_up` is a bitmask of the unfiltered dimensions.

    Events are pre-aggregated so that the cube's 16x row expansion applies only to the finest-grain totals.
    """
    dimensions = ["year", "place", "mag_type", "mag_band"]
    events = mart.withColumn("mag_band", F.floor("mag"))
    base_totals = events.groupBy(*dimensions).agg(
        F.count("*").alias("n"), F.max("mag").alias("max")
    )
    totals = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("long").alias("rolled_up"),
        F.sum("n").alias("n_events"),
        F.max("max").alias("max_mag"),
    )
    return totals.filter("n_events > 0").select(
        "rolled_up", *dimensions, "n_events", "max_mag"
    )


def detect_activity_spikes(
    mart: DataFrame, lookback_days: int = 30, factor: int = 5, min_events: int = 5
) -> DataFrame:
    """Find days when a place had at least `min_events` events and over `factor` times its trailing daily mean."""
    daily_stats = (
        filter_known_places(mart)
        .groupBy("place", F.col("time").cast("date").alias("event_date"))
        .agg(F.count("*").alias("n_events"), F.max("mag").alias("max_mag"))
    )
    lookback_window = (
        Window.partitionBy("place")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_stats = daily_stats.withColumn(
        "n_prior", F.coalesce(F.sum("n_events").over(lookback_window), F.lit(0))
    )
    is_spike = (F.col("n_events") >= min_events) & (
        F.col("n_events") * lookback_days > F.col("n_prior") * factor
    )
    return daily_stats.filter(is_spike).select(
        "place", "event_date", "n_events", "n_prior", "max_mag"
    )


def rule_coverage(mart: DataFrame) -> DataFrame:
    """Count the matched events, distinct raw and resolved places, and unresolved events for each place rule."""
    raw_place = F.col("place_orig")
    place = F.col("place")
    counts = (
        mart.groupBy(raw_place)
        .count()
        .withColumns({"rule": place_rule(raw_place), "place": place_name(raw_place)})
    )
    all_rules = create_single_row_df(
        mart.sparkSession,
        rule=F.explode(F.sequence(F.lit(1), F.lit(count_place_rules()))),
    )
    counts = counts.unionByName(
        all_rules.withColumn("count", F.lit(0)), allowMissingColumns=True
    )
    return counts.groupBy("rule").agg(
        F.sum("count").alias("n_events"),
        F.count(raw_place).alias("n_origins"),
        F.count_distinct(place).alias("n_places"),
        F.sum(F.when(place != "", 0).otherwise(F.col("count"))).alias("n_unplaced"),
    )
