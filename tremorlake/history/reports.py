"""Reports on the history table: point-in-time snapshots, revision statistics and load metrics.

Versions of an id are ordered by (valid_from, hash_value); rows that tie on both are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.epoch import (
    timestamp_to_millis,
    timestamp_literal,
    millis_to_timestamp,
)
from tremorlake.operators.ordered import with_preceding_max
from tremorlake.operators.percentiles import exact_percentiles
from tremorlake.operators.shaping import with_column_evaluated_once
from tremorlake.operators.skew import detect_hot_keys
from tremorlake.schema import CONTENT_COLUMNS, EVENT_COLUMNS
from tremorlake.storage.scratch import materialize

VERSION_ORDER = ["valid_from", "hash_value"]

_UPDATE_TIME_BIT = CONTENT_COLUMNS.index("properties_updated")


def first_version(*columns: str) -> Column:
    """Build an aggregate that returns `columns` from an id's first version as a struct."""
    return F.min_by(F.struct(*columns), F.struct(*VERSION_ORDER))


def current_version(*columns: str) -> Column:
    """Build an aggregate that returns `columns` from an id's latest valid version as a struct, or null if none."""
    return F.max_by(
        F.struct(*columns), F.when(F.col("is_valid"), F.struct(*VERSION_ORDER))
    )


def versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that were current at `as_of`."""
    still_open = F.col("valid_to").isNull() | (
        F.col("valid_to") > timestamp_literal(as_of)
    )
    return history.filter(
        (F.col("valid_from") <= timestamp_literal(as_of)) & still_open
    )


def catalog_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the catalog snapshot at `as_of`, with `closed_since` flagging versions that were closed later."""
    closed_since = F.col("valid_to").isNotNull().alias("closed_since")
    return versions_as_of(history, as_of).select(
        *EVENT_COLUMNS, "valid_from", closed_since
    )


def column_changes(history: DataFrame) -> DataFrame:
    """Count how often each content column was changed, filled, cleared or silently changed between versions.

    A change is silent if the update time stays the same. No deduplication is needed: duplicates sort
    together and produce no differences. Only a hash and a null bit are shuffled for each value.
    """
    hashed_rows = history.selectExpr(
        "id",
        *VERSION_ORDER,
        f"{_bitmask_sql(f'{name} is null' for name in CONTENT_COLUMNS)} as nulls",
        f"struct({', '.join(f'xxhash64({name}) as {name}' for name in CONTENT_COLUMNS)}) as hashes",
    )
    version = F.struct(*VERSION_ORDER, "nulls", "hashes")
    version_pairs = with_preceding_max(
        hashed_rows,
        ["id"],
        VERSION_ORDER,
        {"old": version},
        detect_hot_keys(history, ["id"]),
    )

    # Pre-aggregate version pairs by change bitmask before exploding to one row per column.
    mask_counts = (
        with_column_evaluated_once(
            version_pairs.filter("old is not null"), "old_hashes", F.col("old.hashes")
        )
        .selectExpr(
            f"{_bitmask_sql(f'hashes.{name} != old_hashes.{name}' for name in CONTENT_COLUMNS)} as changed",
            "old.nulls & ~nulls as filled",
            "nulls & ~old.nulls as cleared",
        )
        .groupBy("changed", "filled", "cleared")
        .count()
        .selectExpr(
            "*", f"if(getbit(changed, {_UPDATE_TIME_BIT}) = 0, changed, 0L) as silent"
        )
    )
    zero_row = history.sparkSession.sql("select 0L, 0L, 0L, 0L, 0L")
    by_column = mask_counts.union(zero_row).select(
        "*", F.posexplode(F.lit(CONTENT_COLUMNS)).alias("bit", "column_name")
    )
    metrics = ("changed", "filled", "cleared", "silent")
    totals = (
        F.expr(f"sum(getbit({metric}, bit) * count) as n_{metric}")
        for metric in metrics
    )
    return by_column.groupBy("column_name").agg(*totals)


def magnitude_changes(history: DataFrame) -> DataFrame:
    """Compare initially reported magnitudes with current magnitudes, per network."""
    events = history.groupBy("id").agg(
        first_version("properties_mag").alias("first"),
        current_version("properties_mag", "properties_net").alias("current"),
    )
    first_mag = F.col("first.properties_mag")
    current_mag = F.col("current.properties_mag")
    return (
        events.filter(first_mag.isNotNull() & current_mag.isNotNull())
        .groupBy(F.col("current.properties_net").alias("net"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(first_mag != current_mag).alias("n_revised"),
            F.avg(first_mag).alias("avg_first_mag"),
            F.avg(current_mag).alias("avg_current_mag"),
            F.avg(F.abs(current_mag - first_mag)).alias("avg_abs_change"),
            F.max(F.abs(current_mag - first_mag)).alias("max_abs_change"),
        )
    )


def load_activity(history: DataFrame) -> DataFrame:
    """Count new ids and inserted, closed and open versions per day, including days without loads."""
    opened_date = F.col("valid_from").cast("date")
    closed_date = F.col("valid_to").cast("date")
    interval_counts = history.groupBy(
        opened_date.alias("inserted"), closed_date.alias("closed")
    ).count()
    new_id_counts = (
        history.groupBy("id")
        .agg(F.min(opened_date).alias("new_ids"))
        .groupBy("new_ids")
        .count()
    )
    metrics = ["inserted", "closed", "new_ids"]
    active_days = (
        interval_counts.unionByName(new_id_counts, allowMissingColumns=True)
        .unpivot("count", metrics, "kind", "day")
        .filter("day is not null")
        .groupBy("day")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{metric}', count, 0)) as n_{metric}")
                for metric in metrics
            )
        )
    )

    # The unpartitioned window sees at most one row per day. Explode each row to fill the date gap after it.
    day_window = Window.orderBy("day")
    gap_days = F.coalesce(
        F.datediff(F.lead("day").over(day_window), "day") - 1, F.lit(0)
    )
    n_open = F.sum(F.col("n_inserted") - F.col("n_closed")).over(day_window)
    return (
        active_days.withColumns({"quiet_days": gap_days, "n_open": n_open})
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .selectExpr(
            "date_add(day, later) as load_date",
            *(f"if(later = 0, n_{metric}, 0) as n_{metric}" for metric in metrics),
            "n_open",
        )
    )


def load_lags(history: DataFrame) -> DataFrame:
    """Compute the median, 95th percentile and maximum lag from event time to first load, per network.

    Events that predate the initial load are excluded: they were backfilled and do not reflect ingestion lag.
    """
    first_version_expr = first_version(
        "properties_net", "properties_time", "valid_from"
    )
    first_loads = (
        history.groupBy("id").agg(first_version_expr.alias("first")).select("first.*")
    )
    initial_load_time = history.agg(F.min("valid_from")).scalar()
    lags = first_loads.filter(
        millis_to_timestamp(F.col("properties_time")) >= initial_load_time
    ).select(
        F.col("properties_net").alias("net"),
        (timestamp_to_millis(F.col("valid_from")) - F.col("properties_time")).alias(
            "lag"
        ),
    )
    percentile_columns = {50: "p50_ms", 95: "p95_ms", 100: "max_ms"}
    return (
        exact_percentiles(materialize(lags), "net", "lag", list(percentile_columns))
        .groupBy("net", F.col("n_rows").alias("n_events"))
        .agg(
            *(
                F.expr(f"max(if(percent = {percent}, lag, null)) as {name}")
                for percent, name in percentile_columns.items()
            )
        )
    )


def _bitmask_sql(conditions: Iterable[str]) -> str:
    """Build a SQL bitmask expression whose n-th bit is set if the n-th condition is true."""
    return " | ".join(
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
