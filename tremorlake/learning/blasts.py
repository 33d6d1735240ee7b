"""Binary classifier that distinguishes quarry blasts and explosions from natural events."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import (
    MS_PER_DAY,
    MS_PER_HOUR,
    millis_to_date,
    to_millis,
)
from tremorlake.storage.scratch import Scratch

BLAST_TYPES = ("quarry blast", "explosion")

_DEPTH_BIN_EDGES_KM = (-1, 0, 1, 2, 3, 5, 10)
_MAG_BIN_EDGES = (0.5, 1, 1.5, 2, 2.5, 3, 4)
_NUM_HASHED_FEATURES = 2**13


def score_blasts(catalog_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train a classifier on reviewed events before `train_cutoff`, and score the events at or after it.

    Blasts are shallow, low in magnitude, and occur on weekdays around noon. All features are
    categorical, so the training data is pre-aggregated to a count per label and feature combination,
    and the logistic regression iterates over these counts only. Class weights are balanced.
    """
    features = _build_features()
    label = F.when(
        F.lower("properties.status") == "reviewed",
        F.col("properties.type").isin(*BLAST_TYPES),
    )
    events_df = catalog_df.withColumns({"label": label, **features})
    is_before_cutoff = F.col("properties.time") < to_millis(train_cutoff)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )

    with Scratch(catalog_df.sparkSession) as scratch:
        counts_df = scratch.keep(
            events_df.filter(is_before_cutoff & label.isNotNull())
            .groupBy("label", *features)
            .count()
        )
        class_counts = dict(counts_df.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            scored_df = events_df.filter(~is_before_cutoff).withColumn(
                "score", F.lit(float(True in class_counts))
            )
        else:
            weight = F.col("count") / F.when(
                F.col("label"), class_counts[True]
            ).otherwise(class_counts[False])
            weight *= sum(class_counts.values())
            train_df = hasher.transform(counts_df).withColumns(
                {"is_blast": F.col("label").cast("int"), "weight": weight}
            )
            estimator = LogisticRegression(
                labelCol="is_blast",
                weightCol="weight",
                regParam=0.002,
                standardization=False,
                maxIter=30,
                tol=1e-3,
            )
            scored_df = estimator.fit(train_df).transform(
                hasher.transform(events_df.filter(~is_before_cutoff))
            )
            scored_df = scored_df.withColumn(
                "score", vector_to_array(F.col("probability"))[1]
            )
    return scored_df.select(
        "id", "label", "score", (F.col("score") >= 0.5).alias("predicted")
    )


def _build_features() -> dict[str, Column]:
    """Return categorical features as string columns. Missing values stay null, which the feature hasher ignores."""
    event_time = F.col("properties.time")
    longitude = F.get("geometry.coordinates", 0)
    solar_time = event_time + (
        (F.pmod(longitude + 180, F.lit(360)) - 180) / 360 * MS_PER_DAY
    ).cast("long")
    features = {
        "solar_hours": F.floor(
            F.pmod(solar_time, F.lit(MS_PER_DAY)) / (2 * MS_PER_HOUR)
        ),
        "solar_weekend": F.weekday(millis_to_date(solar_time)) >= 5,
        "utc_weekend": F.weekday(millis_to_date(event_time)) >= 5,
        "depth_step": _bucketize(F.get("geometry.coordinates", 2), _DEPTH_BIN_EDGES_KM),
        "mag_step": _bucketize(F.col("properties.mag"), _MAG_BIN_EDGES),
        "net": F.col("properties.net"),
    }
    return {name: value.cast("string") for name, value in features.items()}


def _bucketize(value: Column, bin_edges: tuple[float, ...]) -> Column:
    return sum((value >= edge).cast("int") for edge in bin_edges)
