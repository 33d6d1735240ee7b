"""Shingle sets and their MinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tremorlake.llm.hashing import mix64

SKETCH_FIELDS = (
    "n_shingles bigint, fingerprint binary, signature array<bigint>, marks binary"
)
# Permutations are applied in chunks, sized so that the shingle ranks fit in the CPU cache.
_RANKS_PER_CHUNK = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingle sets have a Jaccard similarity of at least `percent`.

    Signatures have `n_coordinates` values. The false negative probability is at most `miss_rate`
    for a pair exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.n_coordinates < 2**10
        ):
            raise ValueError(f"impossible settings: {self}")
        if not self.least_matches():
            raise ValueError("this threshold and miss rate need more coordinates")

    def least_matches(self) -> int:
        """Return the minimum matching coordinates for a candidate pair: the binomial quantile at `miss_rate`."""
        n, p = self.n_coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_rate for prob in cdf)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    A text with fewer words forms a single shingle. Texts are split on ASCII whitespace, and only
    ASCII letters are lowercased.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]
    shingles = _runs(word_hashes, shingle_size)

    shingle_sets = []
    for start, end in pairwise(
        np.concatenate([[0], np.cumsum(is_word)])[
            token_lists.offsets.to_numpy()
        ].tolist()
    ):
        if end - start < shingle_size:
            shingle_sets.append(_runs(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
    return shingle_sets


def sketches(texts: pa.Array, similarity: SimilarityConfig) -> Sequence:
    """Compute the `SKETCH_FIELDS` for each text.

    Identical shingle sets have the same 128-bit `fingerprint`. Each `signature` entry encodes a
    coordinate and its MinHash value; the entry modulo `n_coordinates` is the coordinate. `marks`
    holds the low byte of each value, so collision counts based on it may be too high but never
    too low.
    """
    n_coordinates = similarity.n_coordinates
    multipliers = mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    minhashes = np.stack(
        [_compute_signature(shingles, multipliers) for shingles in shingle_sets]
    )
    entries = (minhashes >> np.uint64(11)).astype(np.int64) * n_coordinates + np.arange(
        n_coordinates
    )
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_coordinates,
            entries.ravel(),
        ),
        [low_bytes.tobytes() for low_bytes in minhashes.astype(np.uint8)],
    ]


def _runs(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the lowest-ranked shingle per permutation. Each odd multiplier permutes the hashes' upper 32 bits."""
    if not len(shingles):
        return np.zeros(len(multipliers), np.uint64)
    upper_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    chunk_size = max(1, _RANKS_PER_CHUNK // len(upper_bits))
    min_indices = [
        (multipliers[i : i + chunk_size, None] * upper_bits).argmin(axis=1)
        for i in range(0, len(multipliers), chunk_size)
    ]
    return shingles[np.concatenate(min_indices)]
