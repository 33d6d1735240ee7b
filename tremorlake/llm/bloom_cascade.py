"""Exact set membership using a Bloom filter cascade, for a universe of keys that is known in advance.

Level 0 stores the members, level 1 the non-members that are false positives of level 0, level 2
the members that are false positives of level 1, and so on until a level has no false positives
(Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.names import column, unique_temp_names
from tremorlake.llm.columns import with_python_columns
from tremorlake.llm.hashing import mix64
from tremorlake.storage.scratch import Scratch, materialize

# Maximum members per cascade. Keeps the broadcast under 100 MB, even with 10^13 non-members.
MAX_CASCADE_KEYS = 16_000_000
# Maximum false positive rate per level. A lower rate is used if false positives would outnumber the stored keys.
_FALSE_POSITIVE_RATE = 1 / 64
_MAX_LEVELS = 64


@dataclass(frozen=True)
class _BloomLayout:
    """Size and hash parameters that map keys to bit positions in one level."""

    depth: int
    n_bits: int
    n_probes: int

    @classmethod
    def fitting(cls, depth: int, n_included: int, n_excluded: int) -> _BloomLayout:
        n_probes = math.ceil(
            -math.log2(min(_FALSE_POSITIVE_RATE, n_included / max(n_excluded, 1)))
        )
        return cls(
            depth, 64 * math.ceil(n_included * n_probes / math.log(2) / 64), n_probes
        )

    def places(self, low: np.ndarray, high: np.ndarray, probe: int) -> np.ndarray:
        return mix64(
            mix64(low + np.uint64(self.depth << 32 | probe)) ^ high
        ) % np.uint64(self.n_bits)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, stored as a layout and a bit array per level."""

    levels: tuple[tuple[_BloomLayout, np.ndarray], ...]

    @property
    def n_bytes(self) -> int:
        return sum(words.nbytes for _, words in self.levels)

    def contains(self, digests: pa.StructArray) -> np.ndarray:
        low, high = _split_digests(digests)
        is_member = np.zeros(len(low), bool)
        active_indices = np.arange(len(low))
        for layout, words in self.levels:
            for probe in range(layout.n_probes):
                word, bit = np.divmod(
                    layout.places(low[active_indices], high[active_indices], probe),
                    np.uint64(64),
                )
                active_indices = active_indices[
                    (words[word] >> bit) & np.uint64(1) == 1
                ]
            is_member[active_indices] ^= True
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that is exact for every `key` in `universe` or `members`. Other keys may be misclassified.

    The universe may contain duplicates. It is scanned twice and never shuffled: only the few keys that
    pass level 0 are joined with `members`. Bits are set on executors, and only the bit arrays are collected.
    """
    with Scratch(members.sparkSession) as scratch:
        included = scratch.keep(_hash_keys(members).distinct())
        excluded = _hash_keys(universe)
        n_included, n_excluded = (
            included.count(),
            excluded.agg(F.approx_count_distinct("digest.low")).first()[0],
        )
        levels = []
        while n_included:
            if len(levels) == _MAX_LEVELS:
                raise RuntimeError(
                    "the cascade does not converge; did its input change while it was built?"
                )
            layout = _BloomLayout.fitting(len(levels), n_included, n_excluded)
            levels.append((layout, _build_bit_array(included, layout)))
            false_positives = _apply_bloom_filter(excluded, BloomCascade((levels[-1],)))
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    included, "digest", "left_anti"
                )
            included, excluded = scratch.keep(false_positives), included
            n_included, n_excluded = included.count(), n_included
    return BloomCascade(tuple(levels))


def filter_listed_keys(
    df: DataFrame,
    keys_col: str,
    members: DataFrame,
    max_cascade_keys: int = MAX_CASCADE_KEYS,
) -> DataFrame:
    """Filter the array column `keys_col` to exactly the keys found in `members.key`, without joining `df`.

    If `members` has more than `max_cascade_keys` rows, it is hash-partitioned into buckets, each with
    its own cascade and pass over the data. Null keys are dropped, and a null array becomes empty.
    """
    (flags_col,) = unique_temp_names(df.columns, "flags")
    df = df.withColumn(
        keys_col, F.array_compact(F.coalesce(column(keys_col), F.array()))
    )
    n_buckets = max(1, math.ceil(members.count() / max_cascade_keys))

    def filter_bucket(df: DataFrame, bucket: int) -> DataFrame:
        def is_in_bucket(key: Column) -> Column:
            return F.pmod(F.hash(key), n_buckets) == bucket

        universe = df.select(F.explode_outer(column(keys_col)).alias("key"))
        cascade = build_cascade(
            members.filter(is_in_bucket(F.col("key"))),
            universe.filter(is_in_bucket(F.col("key"))),
        )

        def check_membership(digests: pa.ListArray) -> Sequence:
            offsets = digests.offsets.to_numpy()
            return [
                pa.ListArray.from_arrays(
                    offsets - offsets[0], cascade.contains(digests.flatten())
                )
            ]

        flagged = with_python_columns(
            df,
            [F.transform(column(keys_col), _hash_key)],
            f"{flags_col} array<boolean>",
            lambda: check_membership,
        )
        filtered_keys = F.filter(
            column(keys_col),
            lambda key, index: F.col(flags_col)[index] | ~is_in_bucket(key),
        )
        return flagged.withColumn(keys_col, filtered_keys).drop(flags_col)

    for bucket in range(n_buckets):
        df = filter_bucket(materialize(df) if bucket else df, bucket)
    return df


def _hash_key(key: Column) -> Column:
    """Hash a key to 128 bits, which makes collisions negligible for any realistic number of keys."""
    return F.struct(
        F.xxhash64(key).alias("low"), F.xxhash64(F.lit("high"), key).alias("high")
    )


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.filter("key is not null").select(
        _hash_key(F.col("key")).alias("digest")
    )


def _split_digests(digests: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in digests.flatten()]


def _build_bit_array(hashed_keys: DataFrame, layout: _BloomLayout) -> np.ndarray:
    def compute_bit_positions(digests: pa.StructArray) -> Sequence:
        positions = np.column_stack(
            [
                layout.places(*_split_digests(digests), probe)
                for probe in range(layout.n_probes)
            ]
        )
        offsets = np.arange(len(digests) + 1, dtype=np.int32) * layout.n_probes
        return [pa.ListArray.from_arrays(offsets, positions.ravel().astype(np.int64))]

    set_bits = (
        with_python_columns(
            hashed_keys,
            [F.col("digest")],
            "places array<bigint>",
            lambda: compute_bit_positions,
        )
        .selectExpr("explode(places) as place")
        .groupBy(F.expr("int(place div 64)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(layout.n_bits // 64, np.int64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return words.view(np.uint64)


def _apply_bloom_filter(hashed_keys: DataFrame, level: BloomCascade) -> DataFrame:
    flagged = with_python_columns(
        hashed_keys,
        [F.col("digest")],
        "passes boolean",
        lambda: lambda digests: [level.contains(digests)],
    )
    return flagged.filter("passes").drop("passes")
