"""Magnitude models: b-value estimation, scale conversion and reviewed magnitude prediction."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.dashboard.charts import magnitude_band
from tremorlake.functions.epoch import timestamp_literal
from tremorlake.history.reports import VERSION_ORDER, current_version, first_version
from tremorlake.layers.models import filter_known_places
from tremorlake.operators.skew import join_on
from tremorlake.storage.scratch import materialize

_REPORT_COLUMNS = [
    "properties_mag",
    "properties_magType",
    "properties_net",
    "properties_nst",
    "properties_gap",
    "geometry_altitude",
]
_NUM_HASHED_FEATURES = 1024
_RIDGE_PENALTY = 0.003


def estimate_b_values(mart: DataFrame, min_events: int = 10) -> DataFrame:
    """Estimate the Gutenberg-Richter b-value per place with Aki's maximum-likelihood estimator.

    Small events are under-detected, so the fit starts at the place's most frequent magnitude band.
    """
    band = magnitude_band(F.col("mag"))
    bands = (
        filter_known_places(mart.filter("type = 'earthquake' and mag is not null"))
        .groupBy("place", band.alias("band"))
        .agg(F.count("*").alias("n"), F.sum(F.col("mag") - band).alias("above_band"))
    )
    modal_band = F.first("band").over(
        Window.partitionBy("place").orderBy(F.desc("n"), "band")
    )
    fitted = (
        bands.withColumn("complete_from", modal_band)
        .filter("band >= complete_from")
        .groupBy("place", "complete_from")
        .agg(
            F.sum("n").alias("n_fitted"),
            F.expr("sum(above_band + n * (band - complete_from)) / sum(n) as excess"),
        )
        .filter((F.col("n_fitted") >= min_events) & (F.col("excess") > 0))
    )
    b_value = math.log10(math.e) / F.col("excess")
    return fitted.withColumns(
        {
            "mean_mag": F.expr("complete_from + excess"),
            "b_value": b_value,
            "b_error": b_value / F.sqrt("n_fitted"),
        }
    ).drop("excess")


def fit_scale_conversions(history: DataFrame, min_events: int = 10) -> DataFrame:
    """Fit a least-squares linear conversion for each pair of magnitude scales, using events measured on both."""
    normalized = history.withColumn("scale", F.lower(F.trim("properties_magType")))
    readings = materialize(
        normalized.filter("scale != '' and properties_mag is not null")
        .groupBy("id", "scale")
        .agg(F.max_by("properties_mag", F.struct(*VERSION_ORDER)).alias("mag"))
    )
    # Scales with too few events cannot appear in the result. Dropping them before the self-join leaves
    # only a few readings per id, regardless of how many versions and misspelt scales it has.
    frequent_scales = (
        readings.groupBy("scale")
        .count()
        .filter(F.col("count") >= min_events)
        .select("scale")
    )
    readings = join_on(readings, frequent_scales, ["scale"], "left_semi")

    pairs = join_on(
        readings.toDF("id", "from_scale", "x"),
        readings.toDF("id", "to_scale", "y"),
        ["id"],
    )
    fits = (
        pairs.filter("from_scale != to_scale")
        .groupBy("from_scale", "to_scale")
        .agg(
            F.count("*").alias("n_events"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.expr(
                "sqrt(greatest(var_pop(y) - regr_slope(y, x) * covar_pop(y, x), 0)) as rmse"
            ),
            F.expr("min(x) < max(x) as varies"),
        )
    )
    return fits.filter((F.col("n_events") >= min_events) & F.col("varies")).drop(
        "varies"
    )


def predict_reviewed_magnitudes(
    history: DataFrame, trained_before: datetime
) -> DataFrame:
    """Predict each event's reviewed magnitude from its initial automatic report.

    A ridge regression learns the correction in a single pass over events first loaded before
    `trained_before`, then scores the rest. It accounts for network and scale bias, and for the
    larger errors of reports with few stations or a wide azimuthal gap.
    """
    events = history.groupBy("id").agg(
        first_version("valid_from", "properties_status", *_REPORT_COLUMNS).alias(
            "first"
        ),
        current_version("properties_status", "properties_mag").alias("last"),
    )
    examples = materialize(
        events.filter(
            "lower(first.properties_status) = 'automatic' and lower(last.properties_status) = 'reviewed'"
        )
        .selectExpr(
            "id",
            "first.*",
            "first.properties_mag as first_mag",
            "last.properties_mag as reviewed_mag",
        )
        .withColumn("correction", F.col("reviewed_mag") - F.col("first_mag"))
        .filter("correction is not null")
    )
    features = _build_report_features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    examples = hasher.transform(examples.withColumns(features))
    is_training = F.col("valid_from") < timestamp_literal(trained_before)
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)

    min_correction, max_correction = training.agg(
        F.min("correction"), F.max("correction")
    ).first()
    if min_correction == max_correction:
        predictions = holdout.withColumn("prediction", F.lit(min_correction or 0.0))
    else:
        model = LinearRegression(
            labelCol="correction", solver="normal", regParam=_RIDGE_PENALTY
        ).fit(training)
        predictions = model.transform(holdout)
    return predictions.selectExpr(
        "id", "first_mag", "reviewed_mag", "first_mag + prediction as predicted_mag"
    )


def _build_report_features() -> dict[str, Column]:
    """Build categorical and clamped numeric features. Missing numbers are imputed as zero and flagged."""
    features = {
        "net": F.col("properties_net"),
        "scale": F.lower(F.trim("properties_magType")),
        "size": F.floor("first_mag").cast("string"),
    }
    numeric_features = {
        "mag": ("first_mag", _clamp("first_mag", -2, 10)),
        "stations": ("properties_nst", F.log1p(_clamp("properties_nst", 0, 1000))),
        "gap": ("properties_gap", _clamp("properties_gap", 0, 360) / 360),
        "depth": ("geometry_altitude", F.log1p(_clamp("geometry_altitude", 0, 800))),
    }
    for name, (source_col, value) in numeric_features.items():
        features |= {
            name: value,
            f"no_{name}": F.col(source_col).isNull().cast("double"),
        }
    return features


def _clamp(col_name: str, low: float, high: float) -> Column:
    return F.greatest(F.least(F.coalesce(col_name, F.lit(0)), F.lit(high)), F.lit(low))
