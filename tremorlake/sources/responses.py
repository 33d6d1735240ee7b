"""Parse and land API responses: JSON documents that each contain an array of event records."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import timestamp_literal
from tremorlake.functions.feed_names import window_path
from tremorlake.functions.json_text import (
    parse_array_member,
    parse_object,
    string_value,
)
from tremorlake.operators.shaping import with_column_evaluated_once
from tremorlake.sources.landing import LandingZone
from tremorlake.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

WINDOW_COLUMNS = ["start_date", "end_date", "split_time"]


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode each `body` into one row per feature, with `position`, `id` and the `feature` as single-line JSON.

    A response with no features yields one row with a null position. Its `problem` column gives the
    failure reason, or is null if the array is just empty.
    """
    status = F.col("http_status")
    body = F.col("body")
    element = F.col("element")
    problem = (
        F.when(F.col("features").isNotNull(), None)
        .when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(parse_object(body).isNull(), "not_json")
        .otherwise("no_features")
    )
    passthrough_cols = responses.drop("body").columns
    parsed_df = with_column_evaluated_once(
        responses,
        "features",
        F.when(status == 200, parse_array_member(body, "features")),
    )
    exploded_df = parsed_df.withColumn("problem", problem).select(
        *passthrough_cols,
        "problem",
        F.posexplode_outer("features").alias("position", "element"),
    )
    return exploded_df.select(
        *passthrough_cols,
        "problem",
        F.col("position").cast("long"),
        string_value(F.try_variant_get(element, "$.id", "variant")).alias("id"),
        F.when(
            F.col("position").isNotNull(), F.coalesce(F.to_json(element), F.lit("null"))
        ).alias("feature"),
    )


def features(exploded_df: DataFrame) -> DataFrame:
    """Return one row per feature in each usable response, with its position in the array."""
    return exploded_df.filter("feature is not null").select(
        "response_id", "position", "id", "feature"
    )


def get_unusable_responses(exploded_df: DataFrame) -> DataFrame:
    """Return failed or malformed responses with their failure reasons."""
    return exploded_df.filter("problem is not null").select(
        "response_id", *WINDOW_COLUMNS, "http_status", "problem"
    )


def log_unusable_responses(exploded_df: DataFrame) -> None:
    """Log the number of unusable responses per date window and failure reason."""
    failure_counts = (
        exploded_df.filter("problem is not null")
        .groupBy("start_date", "end_date", "problem")
        .count()
    )
    for start, end, problem, count in failure_counts.toLocalIterator():
        log.warning(
            "%d unusable responses for %s to %s: %s", count, start, end, problem
        )


def land_responses(
    zone: LandingZone, responses: DataFrame, landed_at: datetime, replace: bool = False
) -> DataFrame:
    """Land one file per date window and return each window's `outcome` and `n_lines`.

    A window is 'skipped' without parsing its responses if it has already landed and `replace` is false.
    It is marked 'failed' and remains pending if none of its responses is usable.
    """
    responses = responses.withColumns(
        {
            "path": window_path(*map(F.col, WINDOW_COLUMNS)),
            "landed_at": timestamp_literal(landed_at),
        }
    )
    line_counts = land_usable_responses(zone, zone.pending(responses, replace))
    outcomes = line_counts.withColumn(
        "outcome", F.when(F.col("n_lines").isNull(), "failed").otherwise("landed")
    )
    windows = (
        responses.select("path", *WINDOW_COLUMNS)
        .distinct()
        .join(outcomes, "path", "left")
    )
    return windows.fillna({"outcome": "skipped", "n_lines": 0}).select(
        "path", *WINDOW_COLUMNS, "outcome", "n_lines"
    )


def land_usable_responses(
    zone: LandingZone, responses: DataFrame, all_needed: bool = False
) -> DataFrame:
    """Land responses using their `path` and `landed_at`, and return `n_lines` per path.

    A path is not landed and has a null `n_lines` if all of its responses are unusable or, when
    `all_needed` is set, if any of them is.
    """
    bool_agg = F.bool_and if all_needed else F.bool_or
    n_lines = F.when(bool_agg(F.col("problem").isNull()), F.count("position")).alias(
        "n_lines"
    )
    with Scratch(zone.spark) as scratch:
        exploded_df = scratch.keep(explode_responses(responses))
        log_unusable_responses(exploded_df)
        line_counts = materialize(exploded_df.groupBy("path", "landed_at").agg(n_lines))
        lines = exploded_df.filter("feature is not null").selectExpr(
            "path", "feature as line"
        )
        zone.land(line_counts.filter("n_lines is not null"), lines)
    return line_counts.drop("landed_at")
