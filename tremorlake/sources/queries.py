"""Named queries on responses, feed files and nested records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.skew import join_on
from tremorlake.sources import feed, responses
from tremorlake.sources.catalog import flatten_records, filter_records_between
from tremorlake.sources.dataset import CATALOG_TIME, TODAY, read_table
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.service import CATALOG_START
from tremorlake.storage.scratch import materialize, new_scratch_path
from tremorlake.storage.table import Table


def explode_feature_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON line per event in the API responses, logging any unusable responses."""
    exploded_df = materialize(
        responses.explode_responses(read_table(spark, data_dir, "api_responses"))
    )
    responses.log_unusable_responses(exploded_df)
    return responses.features(exploded_df)


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that must be fetched again, with their failure reasons."""
    return responses.get_unusable_responses(
        responses.explode_responses(read_table(spark, data_dir, "api_responses"))
    )


def land_feed_files(
    spark: SparkSession, data_dir: str, replace: bool = False
) -> DataFrame:
    """Land the API responses as one file per date window and return each window's outcome."""
    zone = LandingZone(
        spark,
        new_scratch_path(spark, "landing"),
        inherited=read_table(spark, data_dir, "landed_files"),
    )
    return responses.land_responses(
        zone, read_table(spark, data_dir, "api_responses"), CATALOG_TIME, replace
    )


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed lines into flat, typed event rows."""
    return feed.filter_valid_rows(
        feed.parse_lines(read_table(spark, data_dir, "feed_lines"))
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines and their rejection reasons to a quarantine table."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    quarantine.append(
        feed.bad_lines(feed.parse_lines(read_table(spark, data_dir, "feed_lines")))
    )
    return quarantine.read()


def feed_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending file and extract the date window from its name."""
    pending_files = (
        read_table(spark, data_dir, "landed_files")
        .filter("not loaded")
        .select("file_id", "path")
    )
    lines = join_on(
        read_table(spark, data_dir, "feed_lines"),
        pending_files,
        ["file_id"],
        "left_semi",
    )
    return feed.validate_files(pending_files, feed.parse_lines(lines))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per file: fields that a load would silently drop or fill with nulls."""
    return feed.detect_schema_drift(read_table(spark, data_dir, "feed_lines"))


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the service's nested records into the 32 event columns."""
    return flatten_records(read_table(spark, data_dir, "quake_catalog"))


def events_in_range(
    spark: SparkSession, data_dir: str, start: date = CATALOG_START, end: date = TODAY
) -> DataFrame:
    """Return the flattened events that a load of the dates [start, end) would receive, without landing any files."""
    return flatten_records(
        filter_records_between(read_table(spark, data_dir, "quake_catalog"), start, end)
    )
