"""Named queries that fit a model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.dashboard.queries import current_mart
from tremorlake.history.reports import versions_as_of
from tremorlake.history.store import get_last_load_time
from tremorlake.layers.models import MART_START, mart_rows, staging_rows
from tremorlake.learning import blasts, forecast, magnitudes, place_variants, regions
from tremorlake.sources.dataset import LOOKBACK_TIME, read_table

TRAINED_BEFORE = datetime(2024, 1, 1)


def fit_magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's b-value, the rate at which earthquake frequency falls with magnitude."""
    return magnitudes.estimate_b_values(current_mart(spark, data_dir))


def fit_magnitude_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear conversions between magnitude scales."""
    return magnitudes.fit_scale_conversions(
        read_table(spark, data_dir, "quake_history")
    )


def predict_reviewed_magnitude(
    spark: SparkSession, data_dir: str, trained_before: datetime = TRAINED_BEFORE
) -> DataFrame:
    """Return predicted and actual reviewed magnitudes for automatic reports after the training period."""
    return magnitudes.predict_reviewed_magnitudes(
        read_table(spark, data_dir, "quake_history"), trained_before
    )


def classify_blasts(
    spark: SparkSession, data_dir: str, trained_before: datetime = TRAINED_BEFORE
) -> DataFrame:
    """Estimate the probability that each event after the training period is a quarry blast or an explosion."""
    return blasts.score_blasts(
        read_table(spark, data_dir, "quake_catalog"), trained_before
    )


def cluster_epicentres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into twenty regions by location."""
    return regions.cluster_epicentres(read_table(spark, data_dir, "quake_catalog"))


def forecast_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast earthquake counts per place for the four weeks after the last load."""
    origin = (
        get_last_load_time(read_table(spark, data_dir, "quake_history")) or MART_START
    )
    return forecast.RateModel().forecast(current_mart(spark, data_dir), origin)


def backtest_event_rates(
    spark: SparkSession, data_dir: str, origin: datetime = LOOKBACK_TIME
) -> DataFrame:
    """Forecast from the data loaded as of `origin` and compare the result with observed counts."""
    historical_mart = mart_rows(
        staging_rows(
            versions_as_of(read_table(spark, data_dir, "quake_history"), origin)
        )
    )
    return forecast.RateModel().backtest(
        historical_mart, current_mart(spark, data_dir), origin
    )


def merge_place_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place name to its canonical region."""
    return place_variants.unite_variants(current_mart(spark, data_dir))
