"""Skew-tolerant joins and per-key row selection that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.names import unique_temp_names
from tremorlake.storage.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.tremorlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_NUM_HASH_BUCKETS = 2**16
_COPIES_PER_CHUNK = 10_000
# Maximum number of 64-bit words in a key hash bitmap (4 MB of values).
_BITMAP_WORDS = 2**19
# Maximum number of 64-bit ids to broadcast (16 MB of values).
BROADCAST_IDS = 2_000_000


def join_on(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on `keys` that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. That rules out the common case of joining rows to their own
    per-key aggregate. Adding the key hash to the condition gives the join its own partitioning.
    Spark can still broadcast a side that is small enough.
    """
    dtypes = dict(rows.dtypes)
    lookup_keys = dict(
        zip(
            keys,
            unique_temp_names([*rows.columns, *lookup.columns], *keys),
            strict=True,
        )
    )
    lookup = lookup.withColumns(
        {lookup_keys[key]: F.col(key).cast(dtypes[key]) for key in keys}
    ).drop(*keys)
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*lookup_keys.values())
    key_conditions = [F.col(key).eqNullSafe(F.col(lookup_keys[key])) for key in keys]
    return rows.join(lookup, [hash_condition, *key_conditions], how).drop(
        *lookup_keys.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_on`, salting the hot keys of `rows` across all tasks. Supports inner and all left join types.

    AQE detects skew from compressed sizes, so it misses hot keys whose rows are nearly identical.
    This function counts rows per key first, unless `lookup` is known to be small enough to
    broadcast. The salt is derived from the input partition id, which separates duplicate rows and
    is stable across task retries.
    """
    is_hot_key = None if _will_be_broadcast(lookup) else detect_hot_keys(rows, keys)
    if is_hot_key is None:
        return join_on(rows, lookup, keys, how)
    num_salts = get_target_parallelism(rows.sparkSession)
    dtypes = dict(rows.dtypes)
    (salt_col,) = unique_temp_names([*rows.columns, *lookup.columns], "salt")
    rows = rows.withColumn(
        salt_col, F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    )
    lookup = lookup.withColumns({key: F.col(key).cast(dtypes[key]) for key in keys})
    lookup = lookup.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    return join_on(rows, lookup, [*keys, salt_col], how).drop(salt_col)


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `lookup`, using null-safe keys.

    Rows are tested against a broadcast bitmap of key hashes without a shuffle, so only possible
    matches need to be shuffled for an exact join. The bitmap size is bounded: additional keys only
    increase the false positive rate.
    """
    dtypes = dict(rows.dtypes)
    word_col, bits_col = unique_temp_names(rows.columns, "word", "bits")
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    word_index = F.shiftrightunsigned(key_hash, 6) % _BITMAP_WORDS
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )

    joined = rows.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_set = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).drop(word_col, bits_col), joined.filter(~is_set).drop(
        word_col, bits_col
    )


def prefilter_anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove most rows with `excluded` keys ahead of an anti join, shuffling only the key columns.

    All other rows are retained. If the anti join will be broadcast, prefiltering has no benefit and is skipped.
    """
    if _will_be_broadcast(excluded):
        return rows
    retained_keys = materialize(
        salted_join(rows.select(*keys), excluded.select(*keys), keys, "left_anti")
    )
    return split_by_keys(rows, retained_keys, keys)[0]


def filter_by_ids(
    rows: DataFrame,
    row_id: Column,
    ids: DataFrame,
    keep: bool = True,
    broadcast_ids: int = BROADCAST_IDS,
) -> DataFrame:
    """Keep rows whose `row_id` is in the materialized integer `ids`, or drop them if `keep` is false.

    Counts the ids and broadcasts them if there are at most `broadcast_ids`, to avoid shuffling wide rows.
    """
    (id_col,) = unique_temp_names(rows.columns, "wanted")
    ids = ids.toDF(id_col)
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    return rows.join(ids, row_id == F.col(id_col), "left_semi" if keep else "left_anti")


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by `order_by`, with nulls lowest. Each task shuffles only one row per key."""
    value_cols = [name for name in rows.columns if name not in keys]
    max_rows = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(rows.columns)


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching every key with too many rows for one task, or None if there are none.

    Rows are counted in a fixed number of hash buckets, so the aggregation size is bounded regardless
    of key cardinality. The few keys that share a bucket with a hot key are also treated as hot.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    bucket_counts = rows.groupBy(bucket.alias("slot")).count()
    large_buckets_expr = F.collect_list(
        F.when(F.col("count") > threshold, F.struct("slot", "count"))
    )
    n_rows, large_buckets = bucket_counts.agg(
        F.sum("count"), large_buckets_expr
    ).first()
    hot_buckets = [
        bucket_id
        for bucket_id, size in large_buckets
        if size > threshold + 2 * n_rows / _NUM_HASH_BUCKETS
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its `count_col` value, which must be positive. Large counts are split across tasks."""
    chunks = rows.withColumn(
        "_left", F.explode(F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_CHUNK)))
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_left", "_copy"
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages whose cost AQE underestimates from data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use all cores. Larger scans are returned unchanged."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size fits the broadcast threshold, with headroom for added join columns."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        2 * int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
