"""Readers for a dataset directory, which holds one Parquet table per job input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.skew import repartition_small_scan
from tremorlake.schema import DELIVERY_SCHEMA, HISTORY_SCHEMA, RECORD_SCHEMA
from tremorlake.sources.service import StoredCatalog

SCHEMAS = {
    "quake_history": HISTORY_SCHEMA,
    "quake_catalog": RECORD_SCHEMA,
    "staged_rows": DELIVERY_SCHEMA,
    "feed_lines": "line_id bigint, file_id bigint, line string",
    "api_responses": (
        "response_id bigint, start_date string, end_date string, split_time boolean, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "landed_files": "file_id bigint, path string, landed_at timestamp_ntz, loaded boolean",
    "load_requests": (
        "request_id bigint, requested_at timestamp_ntz, start_date string, end_date string, split_time boolean"
    ),
}
# Repartitioned on read: Spark sizes scan partitions by bytes, but compressed JSON is small and expensive to parse.
_JSON_TABLES = ("feed_lines", "api_responses")

# Defaults for the named queries: the catalogue snapshot time and the as-of time for point-in-time queries.
CATALOG_TIME = datetime(2024, 7, 1, 5)
TODAY = CATALOG_TIME.date()
LOOKBACK_TIME = datetime(2024, 3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, name, f"{data_dir}/{name}.parquet")


def read_with_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at `path` using the declared schema of table `name`."""
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df) if name in _JSON_TABLES else df


def load_stored_catalog(spark: SparkSession, data_dir: str) -> StoredCatalog:
    """Load the dataset's catalogue snapshot as a service for planning and loading."""
    return StoredCatalog(read_table(spark, data_dir, "quake_catalog"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream; files added to its directory later arrive as new rows."""
    # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
