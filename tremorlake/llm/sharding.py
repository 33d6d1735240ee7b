"""Assign rows to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: a fast and reliable software network load
balancer" (2016). Slot counts differ by at most one between equally weighted shards, and adding
or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.names import column, unique_temp_names

TABLE_SIZE = 65_537
# The lookup table is broadcast, so its size is capped at the first prime above a million.
MAX_TABLE_SIZE = 1_000_003

Shards = int | Iterable[int] | Mapping[int, float]


def build_lookup_table(shards: Shards, table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. `shards` is a shard count, an iterable of ids, or an id-to-weight mapping.

    Each shard has its own slot preference order, defined by a hashed offset and stride. The order
    covers every slot because `table_size` is prime. Shards are scheduled by weighted round-robin,
    and each takes its most preferred free slot. With at least 100 slots per shard, the shards
    are balanced to within 1%.
    """
    shards = range(shards) if isinstance(shards, int) else shards
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and each must have a positive weight"
        )
    if not len(weights) <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"table_size must be a prime between the number of shards and {MAX_TABLE_SIZE}"
        )

    next_slot = {
        shard: xxhash.xxh64_intdigest(b"offset %d" % shard) % table_size
        for shard in weights
    }
    stride = {
        shard: xxhash.xxh64_intdigest(b"stride %d" % shard) % (table_size - 1) + 1
        for shard in weights
    }
    heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    table = [None] * table_size
    for _ in range(table_size):
        _, shard, round_num = heap[0]
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % table_size
        table[next_slot[shard]] = shard
        heapq.heapreplace(
            heap, ((round_num + 1) / weights[shard], shard, round_num + 1)
        )
    return table


def assign_shards(
    df: DataFrame,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add a `shard` column by hashing `key` and joining the broadcast lookup table, without a shuffle.

    The shard depends only on the key, so rows with equal keys (including duplicate rows) share a
    shard, as do all rows with a null key. Other columns are ignored, and an existing `shard`
    column is replaced. Empty input gives an empty result.
    """
    slot_col, shard_col = unique_temp_names(df.columns, "slot", "owner")
    shard_ids = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({slot_col: pa.array(range(table_size)), shard_col: shard_ids})
    )
    row_slot = F.pmod(
        F.xxhash64(F.lit(f"shard {seed}"), column(key)), F.lit(table_size)
    )
    joined_df = df.join(F.broadcast(lookup_df), row_slot == F.col(slot_col))
    return joined_df.withColumn("shard", F.col(shard_col)).drop(slot_col, shard_col)


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned as `shard=N/` to a new `output_dir`, and return a DataFrame that reads it back.

    Rows are shuffled once. A large shard is split across tasks, so a hot key causes no stragglers.
    Rows keep their input order within each file, which preserves any earlier random ordering.
    """
    (order_col,) = unique_temp_names(df.columns, "arrival")
    rebalanced_df = df.withColumn(order_col, F.monotonically_increasing_id()).hint(
        "rebalance", "shard"
    )
    sorted_df = rebalanced_df.sortWithinPartitions("shard", order_col).drop(order_col)
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
