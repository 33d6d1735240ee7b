"""Approximate aggregations that scan the history once and shuffle only fixed-size sketches.

Sketches are built per input partition and merged in two stages, so that no single task has
to merge a sketch from every partition of a very large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256
# 2**14 entries give a standard error of 0.8%, and exact counts below that many ids.
_LOG2_SKETCH_ENTRIES = 14


def distinct_events_by_period(history: DataFrame) -> DataFrame:
    """Count loaded versions and estimate distinct events per month, per year and overall ('all').

    A theta sketch keeps the smallest hashes, so neither row order nor duplicates affect the estimate.
    """
    load_month = F.trunc(F.col("valid_from").cast("date"), "month").alias("month")
    sketches = (
        history.select("id", load_month, _merge_group())
        .groupBy("month", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg(F.xxhash64("id"), _LOG2_SKETCH_ENTRIES).alias("ids"),
        )
    )
    month = F.col("month").cast("string")
    periods = sketches.withColumn(
        "period",
        F.explode(F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))),
    )
    return periods.groupBy("period").agg(
        F.sum("n").alias("n_versions"),
        F.theta_sketch_estimate(F.theta_union_agg("ids", _LOG2_SKETCH_ENTRIES)).alias(
            "approx_events"
        ),
    )


def frequent_place_texts(history: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return frequent raw place strings with their approximate row counts.

    Includes every value with a relative frequency of at least `min_support`, and none below half of it.
    A frequent-items sketch has an error of at most 3.5 / (items tracked) of the row count. The sketch is
    sized to keep that within a quarter of `min_support`, and the cutoff is midway between the two bounds.
    """
    max_items_tracked = int(16 / min_support)
    sketches = (
        history.filter("properties_place is not null")
        .select("properties_place", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(
                f"approx_top_k_accumulate(properties_place, {max_items_tracked}) as texts"
            ),
        )
    )
    # Group by a constant, since a global aggregate would fail when there are no sketches to combine.
    single_group = sketches.groupBy(F.lit("all"))
    merged = single_group.agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_combine(texts, {max_items_tracked}) as texts"),
    )
    top_k = merged.select(
        "n", F.inline(F.expr(f"approx_top_k_estimate(texts, {int(2 / min_support)})"))
    )
    frequent = top_k.filter(F.col("count") >= 0.75 * min_support * F.col("n"))
    return frequent.selectExpr("item as properties_place", "count as approx_rows")


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
