"""Refresh strategies for a layer table: full refresh, incremental by update or load time, and upsert."""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.epoch import (
    millis_to_date,
    timestamp_literal,
    truncate_to_month,
    to_millis,
)
from tremorlake.history.reports import VERSION_ORDER, versions_as_of
from tremorlake.history.store import get_last_load_time
from tremorlake.layers.models import (
    MART,
    Layer,
    build_mart_view,
    mart_rows,
    staging_rows,
)
from tremorlake.operators.shaping import union_by_name
from tremorlake.operators.skew import get_max_row_per_key, join_on
from tremorlake.schema import EVENT_COLUMNS
from tremorlake.storage.scratch import Scratch, materialize
from tremorlake.storage.table import CommitMetadata, Partitioning, Table

MONTH_COLUMN = "event_month"
DEDUP_ORDER = ["properties_updated", "row_id"]


class Increment(Enum):
    """How an incremental run detects changed rows: by the service's update time or by load time."""

    UPDATE_TIME = "update_time"
    LOAD_TIME = "load_time"


class SchemaPolicy(Enum):
    """How an incremental run handles a schema mismatch between a model and its table."""

    FAIL = "fail"
    SYNC_ALL_COLUMNS = "sync_all_columns"


class SchemaChanged(ValueError):
    """Raised when the model and table schemas differ under `SchemaPolicy.FAIL`."""


def by_month(time_col: Column) -> Partitioning:
    return Partitioning(MONTH_COLUMN, truncate_to_month(time_col))


def layer_table(
    spark: SparkSession, path: str, layer: Layer, drafts: bool = True
) -> Table:
    """Return the layer's table, partitioned by event month. By default, writes are drafts until validated."""
    return Table(spark, path, by_month(F.col(layer.time_column)), drafts=drafts)


def event_table(spark: SparkSession, path: str) -> Table:
    """Return a table for the 32 event columns, partitioned by event month."""
    return Table(
        spark, path, by_month(millis_to_date(F.col("properties_time"))), required=["id"]
    )


def refresh_by_update_time(
    layer: Layer,
    table: Table,
    upstream_df: DataFrame,
    full: bool = False,
    policy: SchemaPolicy = SchemaPolicy.FAIL,
    clustered: bool = False,
) -> None:
    """Upsert by id the upstream rows updated after the table's watermark, or rebuild the table if `full`.

    The table is also rebuilt if it is missing or has no watermark. Unlike `refresh_by_load_time`, this
    misses late-arriving rows and rows that change without a new update time. `clustered`
    indicates that `upstream_df` is read from a table partitioned by event month.
    """
    model_df = layer.model(upstream_df)
    watermark = None
    if not full and table.exists():
        _apply_schema_policy(table, model_df, policy)
        watermark = table.read_head().agg(F.max(layer.updated_column)).first()[0]
    if watermark is None:
        _rebuild(table, model_df, clustered)
        return

    with Scratch(table.spark) as scratch:
        updates_df = scratch.keep(
            layer.model(
                _get_latest_after_watermark(upstream_df.filter(layer.takes), watermark)
            )
        )
        if not updates_df.isEmpty():
            table.merge(updates_df, replacing=updates_df.select("id"))


def refresh_by_load_time(
    table: Table,
    model_df: DataFrame,
    history_df: DataFrame,
    full: bool = False,
    policy: SchemaPolicy = SchemaPolicy.FAIL,
    clustered: bool = False,
    up_to: datetime | None = None,
) -> None:
    """Sync a table with `model_df`, derived from `history_df`, by reprocessing ids changed since the last refresh.

    The load-time watermark is committed with the data; a table without one is rebuilt. No changes are missed
    as long as load times strictly increase. Pass `up_to` when `model_df` reflects the history as of that time.
    """
    metadata = table.head().notes
    run_number = metadata.get("run", 0) + 1
    if full or "reached" not in metadata:
        watermark = up_to or get_last_load_time(history_df) or datetime.min
        _rebuild(
            table,
            model_df,
            clustered,
            {"run": run_number, "reached": watermark.isoformat()},
        )
        return

    _apply_schema_policy(table, model_df, policy)
    with Scratch(table.spark) as scratch:
        changed_df = scratch.keep(
            _get_changed_ids(
                history_df,
                datetime.fromisoformat(metadata["reached"]),
                up_to or datetime.max,
            )
        )
        if watermark := changed_df.agg(F.max("touched_at")).first()[0]:
            ids_df = changed_df.select("id")
            table.merge(
                join_on(model_df, ids_df, ["id"], "left_semi"),
                ids_df,
                {"run": run_number, "reached": watermark.isoformat()},
            )


def refresh_standalone_mart(
    table: Table, history_df: DataFrame, up_to: datetime | None = None
) -> None:
    """Refresh a mart by load time directly from the history. `written_in_run` records which run wrote each row.

    If `up_to` is given, the mart is refreshed to its state as of that time.
    """
    mart_df = (
        mart_rows(staging_rows(versions_as_of(history_df, up_to)))
        if up_to
        else build_mart_view(history_df)
    )
    run_number = F.lit(table.head().notes.get("run", 0) + 1).cast("long")
    refresh_by_load_time(
        table, mart_df.withColumn("written_in_run", run_number), history_df, up_to=up_to
    )


def standalone_mart_table(spark: SparkSession, path: str) -> Table:
    """Return a target table for `refresh_standalone_mart`."""
    return layer_table(spark, path, MART, drafts=False)


def upsert_events(table: Table, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest staged row per id into an `event_table`, and return per-month merge metrics."""
    head = table.head()
    before_df = table.scan(head)
    updates_df = materialize(
        get_max_row_per_key(staged_df, ["id"], DEDUP_ORDER).select(EVENT_COLUMNS)
    )
    added_df = updates_df.select("id", table.partitioning.value.alias(MONTH_COLUMN))
    matched_df = join_on(
        before_df.select("id", MONTH_COLUMN),
        added_df.withColumnRenamed(MONTH_COLUMN, "new_month"),
        ["id"],
    )
    removed_df = materialize(matched_df.drop("id"))
    table.merge_into(
        head,
        table.partitions_of(removed_df),
        updates_df,
        replacing=updates_df.select("id"),
    )

    partition_changed = ~F.col(MONTH_COLUMN).eqNullSafe(F.col("new_month"))
    flagged_dfs = (
        before_df.selectExpr(MONTH_COLUMN, "true as before"),
        removed_df.select(
            MONTH_COLUMN,
            F.lit(True).alias("removed"),
            partition_changed.alias("moved_out"),
        ),
        added_df.selectExpr(MONTH_COLUMN, "true as added"),
        table.scan(table.head()).selectExpr(MONTH_COLUMN, "true as after"),
    )
    count_exprs = (
        F.count_if(flag).alias(f"n_{flag}")
        for flag in ("before", "removed", "moved_out", "added", "after")
    )
    return union_by_name(*flagged_dfs).groupBy(MONTH_COLUMN).agg(*count_exprs)


def _rebuild(
    table: Table, df: DataFrame, clustered: bool, metadata: CommitMetadata | None = None
) -> None:
    table.overwrite(df if clustered else table.cluster(df), metadata, clustered=True)


def _get_changed_ids(
    history_df: DataFrame, after: datetime, up_to: datetime
) -> DataFrame:
    """Return ids with a version opened or closed in `(after, up_to]`, with the last change time as `touched_at`."""

    def in_period(name: str) -> Column:
        return (F.col(name) > timestamp_literal(after)) & (
            F.col(name) <= timestamp_literal(up_to)
        )

    changed_at = F.greatest(
        *(F.when(in_period(name), F.col(name)) for name in ("valid_from", "valid_to"))
    )
    changed_df = history_df.filter(in_period("valid_from") | in_period("valid_to"))
    return changed_df.groupBy("id").agg(F.max(changed_at).alias("touched_at"))


def _get_latest_after_watermark(
    upstream_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the rows updated after the watermark, deduplicated to the latest per id if the input is versioned."""
    # Compare in the column's native type so the predicate is pushed down to the Parquet scan.
    is_epoch = dict(upstream_df.dtypes)["properties_updated"] == "bigint"
    updates_df = upstream_df.filter(
        F.col("properties_updated")
        > (to_millis(watermark) if is_epoch else timestamp_literal(watermark))
    )
    if "valid_from" not in upstream_df.columns:
        return updates_df
    return get_max_row_per_key(
        updates_df, ["id"], ["properties_updated", *VERSION_ORDER]
    )


def _apply_schema_policy(
    table: Table, model_df: DataFrame, policy: SchemaPolicy
) -> None:
    table_dtypes = dict(table.read_head().dtypes)
    model_dtypes = dict(model_df.dtypes)
    if table_dtypes == model_dtypes:
        return
    if policy is SchemaPolicy.SYNC_ALL_COLUMNS:
        table.alter(model_df.schema)
        return
    differences = ", ".join(
        f"{name} ({table_dtypes.get(name, 'absent')} in the table, {model_dtypes.get(name, 'absent')} in the model)"
        for name in table_dtypes | model_dtypes
        if table_dtypes.get(name) != model_dtypes.get(name)
    )
    raise SchemaChanged(f"the model no longer fits {table.path}: {differences}")
