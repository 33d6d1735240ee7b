"""Exact percentiles of durations without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.operators.skew import join_on

_BUCKET_BITS = 20


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the smallest value with at least that share of rows at or below it.

    `value_col` must be a bigint column without nulls. A coarse histogram locates the bucket containing
    each target rank, and only that bucket's distinct values (about a million at most) are sorted.
    `df` is read twice. Returns the key, `percent`, `n_rows` and the value.
    """
    bucketed = df.select(
        key_col, value_col, F.shiftright(value_col, _BUCKET_BITS).alias("bucket")
    )
    key_window = Window.partitionBy(key_col)
    histogram = (
        bucketed.groupBy(key_col, "bucket")
        .count()
        .withColumn("n_up_to", F.sum("count").over(key_window.orderBy("bucket")))
        .withColumn("n_rows", F.sum("count").over(key_window))
        .withColumn("n_below", F.col("n_up_to") - F.col("count"))
    )
    scaled_target_rank = F.col("percent") * F.col("n_rows")
    target_buckets = (
        histogram.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(
            (100 * F.col("n_below") < scaled_target_rank)
            & (scaled_target_rank <= 100 * F.col("n_up_to"))
        )
        .select(key_col, "bucket", "percent", "n_rows", "n_below")
    )
    candidates = (
        join_on(bucketed, target_buckets, [key_col, "bucket"])
        .groupBy(key_col, "percent", "n_rows", "n_below", value_col)
        .count()
    )
    rank = F.col("n_below") + F.sum("count").over(
        Window.partitionBy(key_col, "percent").orderBy(value_col)
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(100 * F.col("rank") >= scaled_target_rank)
        .groupBy(key_col, "percent", "n_rows")
        .agg(F.min(value_col).alias(value_col))
    )
