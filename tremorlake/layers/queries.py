"""Named queries that build and validate the layers, using new tables in the shared scratch directory."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.history.queries import reload_requested_ranges, replay_batches
from tremorlake.lake import Lake
from tremorlake.layers import checks, refresh
from tremorlake.layers.build import build_models
from tremorlake.layers.models import (
    MART,
    STAGING,
    WAREHOUSE,
    build_mart_view,
    staging_rows,
)
from tremorlake.operators.skew import join_on
from tremorlake.schema import EVENT_COLUMNS
from tremorlake.sources.dataset import (
    CATALOG_TIME,
    LOOKBACK_TIME,
    read_table,
    load_stored_catalog,
)
from tremorlake.storage.scratch import materialize, new_scratch_path

_CHECK_RESULTS_SCHEMA = "build string, layer string, test string, column_name string, status string, n_failures bigint"


def build_models_full(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Run the main job: rebuild and validate staging, warehouse and mart from the history, and return the mart."""
    history_df = _read_history(spark, data_dir)
    return build_models(
        history_df, new_scratch_path(spark, "models"), environment, full_refresh=True
    ).rows(MART)


def build_models_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from a deterministic sample of 100 versions as a cheap test, and return the mart."""
    return build_models(
        _read_history(spark, data_dir), new_scratch_path(spark, "models"), test_run=True
    ).rows(MART)


def staging_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate only the staging layer."""
    history_df = _read_history(spark, data_dir)
    return build_models(
        history_df,
        new_scratch_path(spark, "models"),
        full_refresh=True,
        layers=[STAGING],
    ).rows(STAGING)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate only the warehouse layer."""
    staging_df = staging_rows(_read_history(spark, data_dir))
    return build_models(
        staging_df,
        new_scratch_path(spark, "models"),
        full_refresh=True,
        layers=[WAREHOUSE],
    ).rows(WAREHOUSE)


def daily_load_and_build(
    spark: SparkSession, data_dir: str, now: datetime = CATALOG_TIME
) -> DataFrame:
    """Build the layers from the stored history, run the daily job once, and return the mart."""
    lake = Lake(
        spark,
        new_scratch_path(spark, "lake"),
        inherited_history=_read_history(spark, data_dir),
    )
    lake.build(full_refresh=True)
    return lake.run_day(load_stored_catalog(spark, data_dir), now).build.rows(MART)


def correct_ranges_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the requested ranges, rebuild all layers, and return the mart rows that were removed or added.

    A full refresh is needed because corrections to old events may not have a new update time.
    """
    corrected_df = reload_requested_ranges(spark, data_dir)
    new_mart_df = build_models(
        corrected_df, new_scratch_path(spark, "models"), full_refresh=True
    ).rows(MART)

    # Only ids with a version opened or closed since the first request can differ.
    first_requested_at = (
        read_table(spark, data_dir, "load_requests").agg(F.min("requested_at")).scalar()
    )
    changed_versions_df = corrected_df.filter(
        F.greatest("valid_from", "valid_to") >= first_requested_at
    )
    changed_ids_df = materialize(changed_versions_df.select("id").distinct())
    mart_dfs = (build_mart_view(_read_history(spark, data_dir)), new_mart_df)
    return checks.diff_rows(
        *(join_on(mart_df, changed_ids_df, ["id"], "left_semi") for mart_df in mart_dfs)
    )


def mart_incremental_by_load_time(
    spark: SparkSession, data_dir: str, first_run: datetime = LOOKBACK_TIME
) -> DataFrame:
    """Build the mart as of `first_run`, then refresh it incrementally by load time, which captures all changes."""
    history_df = _read_history(spark, data_dir)
    mart_table = refresh.standalone_mart_table(spark, new_scratch_path(spark, "mart"))
    refresh.refresh_standalone_mart(mart_table, history_df, up_to=first_run)
    refresh.refresh_standalone_mart(mart_table, history_df)
    return mart_table.read()


def upsert_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current events partitioned by month, upsert the staged rows, and return per-month row counts."""
    target_table = refresh.event_table(spark, new_scratch_path(spark, "events"))
    target_table.overwrite(
        _read_history(spark, data_dir).filter("is_valid").select(EVENT_COLUMNS)
    )
    return refresh.upsert_events(
        target_table, read_table(spark, data_dir, "staged_rows")
    )


def model_build_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same tables before and after applying the staged batches, and return both sets of check results."""
    root = new_scratch_path(spark, "models")
    results = []
    for name, history_df in (
        ("stored", _read_history(spark, data_dir)),
        ("replayed", replay_batches(spark, data_dir)),
    ):
        build_result = build_models(
            history_df, root, full_refresh=True, stop_on_failure=True
        )
        results += [{"build": name, **check._asdict()} for check in build_result.checks]
    return spark.createDataFrame(pa.Table.from_pylist(results), _CHECK_RESULTS_SCHEMA)


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for every column of every layer."""
    return checks.profile_nulls(_read_history(spark, data_dir))


def duplicate_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids duplicated within the warehouse, the mart or a staged batch."""
    return checks.find_duplicate_ids(
        _read_history(spark, data_dir), read_table(spark, data_dir, "staged_rows")
    )


def layer_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and return the stored tables' watermarks for the next catch-up load and incremental runs."""
    lake = Lake(
        spark,
        new_scratch_path(spark, "lake"),
        inherited_history=_read_history(spark, data_dir),
    )
    lake.build(full_refresh=True)
    return lake.watermarks()


def watermark_missed_rows(
    spark: SparkSession, data_dir: str, last_run: datetime = LOOKBACK_TIME
) -> DataFrame:
    """Return the current versions that an incremental run would skip, each with the reason."""
    return checks.find_missed_by_watermark(_read_history(spark, data_dir), last_run)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_history")
