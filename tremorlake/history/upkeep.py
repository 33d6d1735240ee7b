"""Detect and repair history inconsistencies caused by retries, duplicate ids and interrupted loads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.content import fingerprint, revision_key
from tremorlake.functions.epoch import timestamp_literal
from tremorlake.operators.ordered import with_preceding_max
from tremorlake.operators.shaping import with_column_evaluated_once
from tremorlake.operators.skew import (
    get_max_row_per_key,
    detect_hot_keys,
    join_on,
    salted_join,
)
from tremorlake.schema import EVENT_COLUMNS, HISTORY_COLUMNS
from tremorlake.storage.scratch import materialize

MERGE_GAP = timedelta(seconds=60)

_MAX_TIMESTAMP = "timestamp_ntz '+100000-01-01'"
_INTERVAL_COLUMNS = ("valid_from", "end", "n_merged")


def audit(history: DataFrame) -> DataFrame:
    """Run integrity checks on each id's versions and return one row per id and `problem` found.

    The problems are 'no_valid' (no valid version), 'many_valid' (multiple valid versions),
    'repeated_row' (duplicate rows), 'overlap' (distinct versions with overlapping validity
    intervals) and 'went_back' (the update time decreased in a later load).
    """
    hot = detect_hot_keys(history, ["id"])
    if hot is None:
        # Without skew, all steps can share one shuffle. With skew, each step progressively reduces the hot ids.
        history = history.repartition("id")

    # Rows with the same id, valid_from and hash_value are duplicates.
    versions = history.groupBy(
        "id",
        "valid_from",
        "hash_value",
        "is_valid",
        "properties_updated",
        _effective_valid_to().alias("end"),
    ).count()
    nonempty_interval_end = F.when(F.col("end") > F.col("valid_from"), F.col("end"))
    load_stats = versions.groupBy("id", "valid_from").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("is_valid"), F.col("count")).otherwise(0)).alias("n_valid"),
        F.max("count").alias("most_copies"),
        F.count(nonempty_interval_end).alias("n_spans"),
        F.max(nonempty_interval_end).alias("end"),
        F.min("properties_updated").alias("oldest"),
        F.max("properties_updated").alias("newest"),
    )
    preceding_max_columns = {
        "end_before": F.col("end"),
        "newest_before": F.col("newest"),
    }
    load_stats = with_preceding_max(
        load_stats, ["id"], ["valid_from"], preceding_max_columns, hot
    )

    checks = {
        "no_valid": "sum(n_valid) = 0",
        "many_valid": "sum(n_valid) > 1",
        "repeated_row": "max(most_copies) > 1",
        "overlap": "bool_or(n_spans > 1 or (n_spans = 1 and valid_from < end_before))",
        "went_back": "bool_or(oldest < newest_before)",
    }
    violations = F.array(
        *(F.when(F.expr(condition), problem) for problem, condition in checks.items())
    )
    results_by_id = load_stats.groupBy("id").agg(
        violations.alias("found"), F.sum("n_rows").alias("n_versions")
    )
    return results_by_id.select(
        "id", F.explode("found").alias("problem"), "n_versions"
    ).filter("problem is not null")


def find_inconsistent_ids(history: DataFrame) -> DataFrame:
    """Return ids with multiple valid versions (`n_valid`), or whose valid version is older than a closed one."""
    id_stats = history.groupBy("id").agg(
        F.count_if("is_valid").alias("n_valid"),
        F.expr(
            "not max(if(is_valid, properties_updated, null)) <=> max(properties_updated)"
        ).alias("newest_is_closed"),
    )
    return id_stats.filter("n_valid > 1 or (n_valid = 1 and newest_is_closed)")


def mended(versions: DataFrame, now: datetime) -> DataFrame:
    """Given all `versions` of the ids to repair, return the rows that replace their valid versions.

    The winner for each id has the latest update time. Ties prefer valid over closed rows, then the latest
    load, then the greatest event column values. All other valid rows are closed, including duplicates of
    the winner. A closed winner stays closed, and its content is inserted as a new valid version.
    """
    numbered = materialize(
        versions.withColumn("number", F.monotonically_increasing_id())
    )
    order_by = [
        "properties_updated",
        "is_valid",
        "valid_from",
        *EVENT_COLUMNS,
        "number",
    ]
    winners = materialize(
        get_max_row_per_key(numbered, ["id"], list(dict.fromkeys(order_by)))
    )

    valid = salted_join(
        numbered.filter("is_valid"),
        winners.selectExpr("id", "number as winner"),
        ["id"],
    )
    is_winner = F.col("number") == F.col("winner")
    updated = valid.withColumns(
        {
            "is_valid": is_winner,
            "valid_to": F.when(is_winner, F.col("valid_to")).otherwise(
                timestamp_literal(now)
            ),
        }
    )
    reopened = winners.filter("not is_valid").withColumns(
        {
            "is_valid": F.lit(True),
            "valid_from": timestamp_literal(now),
            "valid_to": F.lit(None),
            "hash_value": fingerprint(),
        }
    )
    return updated.select(HISTORY_COLUMNS).union(reopened.select(HISTORY_COLUMNS))


def compact(history: DataFrame, merge_gap: timedelta = MERGE_GAP) -> DataFrame:
    """Merge duplicates and consecutive versions with identical event columns; `n_merged` counts the merged rows.

    A version is merged into the preceding interval if it starts at most `merge_gap` after that interval
    ends. Content that reappears after a longer gap remains a separate version.
    """
    intervals = with_column_evaluated_once(
        history.select(
            *EVENT_COLUMNS, "valid_from", _effective_valid_to().alias("end")
        ),
        "revision",
        revision_key(),
    )
    intervals = intervals.withColumn("n_merged", F.lit(1).cast("long"))
    # Check ids for skew first: only a hot id can have a hot revision, and counting ids reads a single column.
    is_hot_id = detect_hot_keys(history, ["id"])
    hot = (
        None
        if is_hot_id is None
        else detect_hot_keys(intervals.filter(is_hot_id), ["revision"])
    )
    if hot is None:
        merged = _merge_intervals(intervals, merge_gap)
    else:
        # Run only a hot revision's distinct intervals through the blockwise scan, then join its payload back.
        hot_payloads = intervals.filter(hot).drop(*_INTERVAL_COLUMNS).distinct()
        hot_intervals = materialize(
            intervals.filter(hot)
            .groupBy("revision", "valid_from", "end")
            .agg(_sum_n_merged())
        )
        hot_merged = _merge_intervals(hot_intervals, merge_gap, hot=F.lit(True))
        merged = _merge_intervals(intervals.filter(~hot), merge_gap).unionByName(
            join_on(hot_merged, hot_payloads, ["revision"])
        )

    return merged.select(
        *EVENT_COLUMNS,
        (F.col("end") == F.expr(_MAX_TIMESTAMP)).alias("is_valid"),
        "valid_from",
        F.nullif("end", F.expr(_MAX_TIMESTAMP)).alias("valid_to"),
        "n_merged",
    )


def _merge_intervals(
    intervals: DataFrame, merge_gap: timedelta, hot: Column | None = None
) -> DataFrame:
    """Merge each `revision`'s [valid_from, end) intervals that are at most `merge_gap` apart (gaps and islands)."""
    group_columns = intervals.drop(*_INTERVAL_COLUMNS).columns
    start = F.col("valid_from")
    intervals = with_preceding_max(
        intervals,
        ["revision"],
        ["valid_from", "end"],
        {"end_before": F.col("end")},
        hot,
    )
    starts_island = F.col("end_before").isNull() | (
        start > F.col("end_before") + merge_gap
    )
    intervals = intervals.withColumn("opens_at", F.when(starts_island, start))
    intervals = with_preceding_max(
        intervals,
        ["revision"],
        ["valid_from", "end_before"],
        {"run": F.col("opens_at")},
        hot,
    )

    islands = intervals.groupBy(
        *group_columns, F.coalesce("opens_at", "run").alias("valid_from")
    )
    return islands.agg(F.max("end").alias("end"), _sum_n_merged())


def _sum_n_merged() -> Column:
    return F.sum("n_merged").alias("n_merged")


def _effective_valid_to() -> Column:
    return F.coalesce("valid_to", F.expr(_MAX_TIMESTAMP))
