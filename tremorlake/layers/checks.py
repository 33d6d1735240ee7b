"""Data quality checks and diagnostic reports for the layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.content import content_key
from tremorlake.functions.epoch import timestamp_literal, to_millis
from tremorlake.layers.models import (
    LAYERS,
    MART,
    MART_START,
    STAGING,
    WAREHOUSE,
    Layer,
    build_mart_view,
    staging_rows,
    warehouse_rows,
)
from tremorlake.operators.shaping import union_by_name
from tremorlake.operators.skew import repeat_rows, salted_join
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import Table


class CheckResult(NamedTuple):
    """Result of one check: 'pass', 'fail', or 'skipped' if its layer was not built."""

    layer: str
    test: str
    column_name: str
    status: str = "skipped"
    n_failures: int | None = None


def declared_checks(layer: Layer) -> list[CheckResult]:
    """Return the layer's checks with status 'skipped', without running them."""
    checks = [CheckResult(layer.name, "not_null", name) for name in layer.not_null]
    return (
        checks + [CheckResult(layer.name, "unique", layer.unique)]
        if layer.unique
        else checks
    )


def run_checks(layer: Layer, df: DataFrame) -> list[CheckResult]:
    """Run all of the layer's checks in one scan, counting rows with nulls and duplicated keys as failures."""
    null_count_exprs = [
        F.count_if(F.col(name).isNull()).alias(f"null_{name}")
        for name in layer.not_null
    ]
    if layer.unique:
        per_key_df = df.groupBy(layer.unique).agg(
            *null_count_exprs, F.count(layer.unique).alias("n_rows")
        )
        totals_df = per_key_df.agg(
            *(F.sum(f"null_{name}") for name in layer.not_null),
            F.count_if(F.col("n_rows") > 1),
        )
    else:
        totals_df = df.agg(*null_count_exprs)
    return [
        check._replace(
            status="fail" if n_failures else "pass", n_failures=n_failures or 0
        )
        for check, n_failures in zip(
            declared_checks(layer), totals_df.first(), strict=True
        )
    ]


def profile_nulls(history_df: DataFrame) -> DataFrame:
    """Count nulls per layer and column, and report whether required columns pass the not-null check."""
    # The warehouse is the `is_valid` subset of staging, so one scan of the wide rows covers both.
    staging_df = staging_rows(history_df)
    mart_df = build_mart_view(history_df)
    counts_df = materialize(
        staging_df.groupBy(F.col("is_valid").alias("is_current")).agg(
            *_non_null_counts(staging_df)
        )
    )
    profile_dfs = (
        _null_counts(STAGING, counts_df, staging_df.columns),
        _null_counts(
            WAREHOUSE,
            counts_df.filter("is_current"),
            warehouse_rows(staging_df).columns,
        ),
        _null_counts(MART, mart_df.agg(*_non_null_counts(mart_df)), mart_df.columns),
    )
    return reduce(DataFrame.union, profile_dfs).withColumn(
        "passed", F.expr("not required or n_null = 0")
    )


def watermarks(history_df: DataFrame, tables: Mapping[str, Table]) -> DataFrame:
    """Return the row count, max event time and max update time of the history and each stored layer.

    The next catch-up load starts at the history's `last_event_time`. A layer's next incremental run starts
    after its own `watermark`, which includes unpublished drafts. A layer that was never built reports zero rows.
    """

    def summarize_layer(name: str, layer: Layer, df: DataFrame) -> DataFrame:
        max_times = F.max(layer.time_column).alias("last_event_time"), F.max(
            layer.updated_column
        ).alias("watermark")
        return df.select(
            F.lit(name).alias("layer"), F.count("*").alias("n_rows"), *max_times
        )

    summary_dfs = [summarize_layer("history", STAGING, staging_rows(history_df))]
    empty_df = history_df.limit(0)
    for layer in LAYERS:
        table = tables[layer.name]
        empty_df = layer.model(empty_df)
        summary_dfs.append(
            summarize_layer(
                layer.name, layer, table.read_head() if table.exists() else empty_df
            )
        )
    return reduce(DataFrame.union, summary_dfs)


def find_duplicate_ids(history_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the ids duplicated within the 'warehouse', the 'mart' or a single pending 'batch'.

    `n_contents` distinguishes exact duplicates from conflicting rows.
    """
    in_mart_range = F.col("properties_time") >= to_millis(MART_START)
    content_counts_df = (
        union_by_name(history_df.filter("is_valid"), staged_df)
        .groupBy("loaded_at", "id", in_mart_range.alias("is_charted"), content_key())
        .count()
    )

    def count_in_scope(scope: str, condition: str) -> Column:
        n_rows = F.sum(F.when(F.expr(condition), F.col("count"))).alias("n_rows")
        return F.struct(
            F.lit(scope).alias("scope"),
            n_rows,
            F.count_if(F.expr(condition)).alias("n_contents"),
        )

    scopes = F.array(
        count_in_scope("warehouse", "loaded_at is null"),
        count_in_scope("mart", "loaded_at is null and is_charted"),
        count_in_scope("batch", "loaded_at is not null"),
    )
    id_counts_df = (
        content_counts_df.groupBy("loaded_at", "id")
        .agg(scopes.alias("scopes"))
        .select("*", F.inline("scopes"))
    )
    return id_counts_df.filter("n_rows > 1").select(
        "scope", "loaded_at", "id", "n_rows", "n_contents"
    )


def find_missed_by_watermark(history_df: DataFrame, last_run: datetime) -> DataFrame:
    """Return the current versions loaded after `last_run` that an update-time refresh will skip, with the reason."""
    updated = F.col("properties_updated")
    previous_df = history_df.filter(F.col("valid_from") <= timestamp_literal(last_run))
    watermark = F.lit(previous_df.agg(F.max(updated)).first()[0]).cast("long")
    missed_df = history_df.filter(
        F.col("is_valid") & (F.col("valid_from") > timestamp_literal(last_run))
    )
    missed_df = missed_df.filter(
        watermark.isNotNull() & (updated.isNull() | (updated <= watermark))
    )

    known_revisions_df = previous_df.select(
        "id", updated, F.lit(True).alias("known_revision")
    ).distinct()
    known_events_df = previous_df.select(
        "id", F.lit(True).alias("known_event")
    ).distinct()
    missed_df = salted_join(
        missed_df.select("id", "valid_from", updated), known_events_df, ["id"], "left"
    )
    missed_df = salted_join(
        missed_df, known_revisions_df, ["id", "properties_updated"], "left"
    )
    reason = (
        F.when(updated.isNull(), "no_update_time")
        .when(F.col("known_event").isNull(), "late_event")
        .when(F.col("known_revision"), "same_update_time")
        .otherwise("late_revision")
    )
    return missed_df.select(
        "id",
        "valid_from",
        updated,
        watermark.alias("watermark"),
        reason.alias("reason"),
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the multiset symmetric difference in one aggregation, with `side` set to 'old' or 'new'."""
    signed_df = old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )
    diff_df = (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    side = F.when(F.col("surplus") > 0, "new").otherwise("old")
    return repeat_rows(
        diff_df.select(
            side.alias("side"), *old_df.columns, F.abs("surplus").alias("copies")
        ),
        "copies",
    )


def _non_null_counts(df: DataFrame) -> list[Column]:
    return [
        F.expr("count(*) as n_rows"),
        *(F.expr(f"count({name}) as {name}") for name in df.columns),
    ]


def _null_counts(
    layer: Layer, non_null_counts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{name}', coalesce(sum(n_rows - {name}), 0)" for name in columns
    )
    totals_df = non_null_counts_df.selectExpr(
        "coalesce(sum(n_rows), 0) as n_rows", f"map({map_entries}) as nulls"
    )
    per_column_df = totals_df.select(
        "n_rows", F.explode("nulls").alias("column_name", "n_null")
    )
    is_required = F.col("column_name").isin(list(layer.not_null)).alias("required")
    return per_column_df.select(
        F.lit(layer.name).alias("layer"), "column_name", "n_rows", "n_null", is_required
    )
