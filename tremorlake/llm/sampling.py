"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.names import unique_temp_names

# The prefilter targets this multiple of the sample size to allow for variance, duplicates and null hashes.
_OVERSAMPLING_MARGIN = 16


def sample_bottom_k(df: DataFrame, hash_expr: Column, size: int) -> DataFrame:
    """Return one row for each of up to `size` smallest values of `hash_expr`, a 64-bit hash. Nulls are never sampled.

    A sort with a limit would send `size` rows from every partition to one task. To avoid that, rows are
    prefiltered by a hash threshold, which keeps roughly the same number regardless of table size.
    """
    (hash_col,) = unique_temp_names(df.columns, "drawn")
    threshold = (
        min(2**64 * _OVERSAMPLING_MARGIN * size // max(df.count(), 1), 2**64 - 1)
        - 2**63
    )
    candidates = (
        df.withColumn(hash_col, hash_expr)
        .filter(F.col(hash_col) <= threshold)
        .dropDuplicates([hash_col])
    )
    return candidates.orderBy(hash_col).limit(size).drop(hash_col)
