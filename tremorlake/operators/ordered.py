"""Running aggregates per key, including hot keys too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.operators.skew import get_target_parallelism, join_on
from tremorlake.storage.scratch import materialize


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    is_hot_key: Column | None,
) -> DataFrame:
    """Add the maximum of each of `values` over the key's preceding rows, or null for the first row.

    Non-skewed keys use a single window. Rows matching `is_hot_key` (see `detect_hot_keys`) are
    range-partitioned into blocks of roughly equal size. Each block's running maximum is computed
    independently and then combined with the maximum of the preceding blocks.
    """
    if is_hot_key is None:
        return _with_window_max(df, keys, order_by, values)

    # The input partition id breaks ties so that even exact duplicates are distributed. The partition count
    # is explicit because duplicates compress too well for size-based estimates. Range boundaries are
    # sampled, so materialize the blocks to keep them consistent across both reads.
    hot_rows = df.filter(is_hot_key).withColumn("_block", F.spark_partition_id())
    partitioned = hot_rows.repartitionByRange(
        get_target_parallelism(df.sparkSession), *keys, *order_by, "_block"
    )
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    block_keys = [*keys, "_block"]

    carry_cols = {name: f"_carried_{name}" for name in values}
    block_maxima = blocks.groupBy(*block_keys).agg(
        *(F.max(value).alias(carry_cols[name]) for name, value in values.items())
    )
    preceding_maxima = _with_window_max(
        block_maxima,
        keys,
        ["_block"],
        {name: F.col(name) for name in carry_cols.values()},
    )
    hot_result = join_on(
        _with_window_max(blocks, block_keys, order_by, values),
        preceding_maxima,
        block_keys,
    )
    hot_result = hot_result.withColumns(
        {name: F.greatest(name, carry_cols[name]) for name in values}
    )

    non_skewed_result = _with_window_max(df.filter(~is_hot_key), keys, order_by, values)
    return non_skewed_result.unionByName(
        hot_result.drop("_block", *carry_cols.values())
    )


def _with_window_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: F.max(value).over(preceding_window) for name, value in values.items()}
    )
