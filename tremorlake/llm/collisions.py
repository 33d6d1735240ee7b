"""Per-task logic of the inverted index join: merge the posting lists of one bounded-size tile.

The merge follows Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches" (2008): only a text's short posting lists are merged to generate candidates, which are
then probed against its long lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tremorlake.llm.minhash import SimilarityConfig, compute_shingle_sets


class Tile:
    """A block of texts with their signatures (`marks`), `n_shingles` and posting list indices (`lists`).

    A pair is compared only if one row is a `probe` and the other is a `target`.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig, min_matches: int):
        self.rows = rows.sort_by(
            [("is_pivot", "descending"), ("node", "ascending")]
        ).combine_chunks()
        self._similarity = similarity
        self._least_matches = min_matches
        self._sizes = self.rows["n_shingles"].to_numpy()
        self._marks = np.frombuffer(
            b"".join(self.rows["marks"].to_pylist()), np.uint8
        ).reshape(len(rows), -1)
        posting_indices = self.rows["lists"].chunk(0)
        self._posted = np.zeros(self._marks.shape[::-1], bool)
        self._posted[
            posting_indices.flatten().to_numpy(),
            posting_indices.value_parent_indices().to_numpy(),
        ] = True

    def rows_with_a_match(self) -> pa.Table:
        """Return the rows that meet the match threshold with another row. Only these need their text fetched."""
        matched = np.zeros(len(self.rows), bool)
        for probe, pending_targets in self._probes():
            candidates = self._matches(
                probe, pending_targets & ~matched if matched[probe] else pending_targets
            )
            matched[candidates] = True
            matched[probe] |= len(candidates) > 0
        return self.rows.filter(matched)

    def links(self) -> pa.Table:
        """Verify candidates by exact Jaccard similarity, skipping pairs that are already connected.

        Instead of one row per pair, return an edge from each connected text `a` to the root `b` of its
        connected component in this tile. The root is the pivot if present, otherwise the smallest node.
        """
        shingle_sets = compute_shingle_sets(
            self.rows["text"].chunk(0), self._similarity.shingle_words
        )
        all_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(
            shingle_ids.astype(np.int32), np.cumsum(self._sizes)[:-1]
        )
        in_probe = np.zeros(len(all_shingles), bool)
        roots = np.arange(len(shingle_sets))
        for probe, pending_targets in self._probes():
            candidates = self._matches(probe, pending_targets & (roots != roots[probe]))
            if not len(candidates):
                continue
            sizes = self._sizes[candidates]
            in_probe[shingle_sets[probe]] = True
            is_shared = in_probe.take(
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            in_probe[shingle_sets[probe]] = False
            intersection_sizes = np.add.reduceat(
                is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
            )
            verified = candidates[
                100 * intersection_sizes
                >= self._similarity.percent
                * (sizes + self._sizes[probe] - intersection_sizes)
            ]
            roots_to_merge = roots[np.append(verified, probe)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        nodes = self.rows["node"].to_numpy()
        is_non_root = roots != np.arange(len(shingle_sets))
        return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})

    def _probes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe index with a mask of the targets not yet used as probes, so no pair is compared twice."""
        pending_targets = self.rows["target"].to_numpy().copy()
        for probe in np.flatnonzero(self.rows["probe"].to_numpy()):
            pending_targets[probe] = False
            yield probe, pending_targets

    def _matches(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        shares_posting_list = self._posted[self._posted[:, probe]].any(axis=0)
        size = self._sizes[probe]
        percent = self._similarity.percent
        passes_size_filter = 100 * np.minimum(
            self._sizes, size
        ) >= percent * np.maximum(self._sizes, size)
        candidates = np.flatnonzero(eligible & shares_posting_list & passes_size_filter)
        collisions = np.count_nonzero(
            self._marks[candidates] == self._marks[probe], axis=1
        )
        return candidates[collisions >= self._least_matches]
