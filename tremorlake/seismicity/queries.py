"""Named queries for seismicity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.dashboard.charts import monthly_trend
from tremorlake.layers.models import build_mart_view, mart_rows, staging_rows
from tremorlake.seismicity import aftershocks, duplicates, zones
from tremorlake.sources.catalog import flatten_records
from tremorlake.sources.dataset import read_table


def near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: pairs of reports from different networks within 16 seconds and 100 km."""
    return duplicates.find_near_duplicates(read_table(spark, data_dir, "quake_catalog"))


def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same earthquake according to `properties.ids`."""
    return duplicates.find_alias_groups(read_table(spark, data_dir, "quake_catalog"))


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aftershocks within 30 days and 100 km of each shock of magnitude 6 or more."""
    return aftershocks.count_aftershocks(read_table(spark, data_dir, "quake_catalog"))


def aftershock_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event through its chain of parent shocks to its main shock."""
    return aftershocks.build_aftershock_families(
        read_table(spark, data_dir, "quake_catalog")
    )


def main_shock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend without aftershocks, so that one large earthquake does not inflate the counts."""
    main_shocks = aftershocks.decluster_catalog(
        read_table(spark, data_dir, "quake_catalog")
    )
    return monthly_trend(mart_rows(staging_rows(flatten_records(main_shocks))))


def quake_prone_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of half-degree grid cells with high earthquake counts."""
    return zones.find_active_zones(
        build_mart_view(read_table(spark, data_dir, "quake_history"))
    )
