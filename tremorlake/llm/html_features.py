"""Per-node features for the content extraction model: markup, text length, link density and position."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tremorlake.llm.html_blocks import (
    ARTICLE,
    BOX,
    CELL,
    CONTENT_MARK,
    FORM,
    FURNITURE_MARK,
    HEADER_MARK,
    HEADING,
    HEADLINE,
    KINDS,
    MAIN,
    MARKS,
    PAGE,
    TEXT,
)
from tremorlake.llm.tree_model import Forest

# Position of a node relative to a reference element on the same page.
_POSITIONS = range(5)
_NOWHERE, _INSIDE, _AROUND, _BEFORE, _AFTER = _POSITIONS

_SIZE_STEPS = (1, 20, 60, 200, 1000)
_LINK_STEPS = (0.01, 0.4, 0.8)
_SHARE_STEPS = (0.02, 0.1, 0.3, 0.6, 0.9)
# An ancestor of the headline with this many characters of other prose qualifies as the story container.
_STORY_CHARS = 200


class PageForest:
    """The nodes of several `BlockTree`s combined into one forest, stored as one array per node property."""

    def __init__(self, trees: Sequence[np.ndarray]):
        sizes = [len(nodes) for nodes in trees]
        parent, self._depth, self.kind, self._mark, self._chars, self._link_chars = (
            np.concatenate(trees).T
        )
        self.starts = np.cumsum([0, *sizes[:-1]])
        self.forest = Forest(parent + np.repeat(self.starts, sizes), self._depth)
        self._all_chars = self.forest.gather(self._chars)
        self._furniture = self._trusted_furniture_marks()
        self._in_furniture = self.forest.inherit(self._furniture, np.logical_or)

    def marked_as_article(self) -> np.ndarray:
        """Return a mask of the non-boilerplate nodes in each page's article element, if it has exactly one."""
        articles = (self.kind == ARTICLE) & ~self._in_furniture
        has_single_article = (
            self.forest.gather(articles.astype(int))[self.forest.root] == 1
        )
        return (
            self.forest.inherit(articles, np.logical_or)
            & ~self._in_furniture
            & has_single_article
        )

    def features(self) -> tuple[np.ndarray, int]:
        """Return the feature indices (one row per feature cross) and the total number of features."""
        forest, kind = self.forest, self.kind
        node_prose = np.where(self._in_furniture, 0, self._chars - self._link_chars)
        subtree_prose = forest.gather(node_prose)
        core = self._core(node_prose)
        story = self._story(node_prose, core)

        node_kind = kind, len(KINDS)
        parent_kind = kind[forest.parent], len(KINDS)
        is_text = kind == TEXT, 2
        in_boilerplate = self._in_furniture, 2
        text_length = _bucketize(self._all_chars, _SIZE_STEPS)
        link_density = _bucketize(
            forest.gather(self._link_chars) / np.maximum(self._all_chars, 1),
            _LINK_STEPS,
        )
        prose_share = _bucketize(
            subtree_prose / np.maximum(subtree_prose[forest.root], 1), _SHARE_STEPS
        )
        core_pos = (self._places(core), len(_POSITIONS))
        story_pos = (self._places(story), len(_POSITIONS))
        article_pos = self._places(self._heaviest(kind == ARTICLE, subtree_prose)), len(
            _POSITIONS
        )
        marked_content = (
            (kind == MAIN) | (self._mark == CONTENT_MARK)
        ) & forest.gather(story | core, np.logical_or)
        content_pos = self._places(self._heaviest(marked_content, self._depth)), len(
            _POSITIONS
        )
        in_non_core_box = (
            forest.inherit(
                (kind == BOX) & ~forest.gather(core, np.logical_or), np.logical_or
            ),
            2,
        )
        # On a page that marks its boilerplate, the absence of a mark is itself a signal.
        boilerplate_count = _bucketize(
            forest.gather((self._furniture & (kind != FORM)).astype(int))[forest.root],
            (1, 2, 3),
        )
        is_sole_block = forest.gather((kind == TEXT).astype(int))[forest.parent] == 1, 2

        feature_crosses = [
            (node_kind, parent_kind),
            (node_kind, link_density),
            (node_kind, text_length),
            (is_text, prose_share),
            ((self._mark, len(MARKS)), (self._furniture, 2)),
            (is_text, in_boilerplate),
            (is_text, in_boilerplate, article_pos),
            (is_text, in_boilerplate, content_pos),
            (is_text, in_boilerplate, core_pos),
            (is_text, in_boilerplate, story_pos),
            (in_boilerplate, core_pos, story_pos),
            (node_kind, in_non_core_box, link_density),
            (in_boilerplate, story_pos, boilerplate_count),
            (in_boilerplate, core_pos, parent_kind, is_sole_block),
            (
                in_boilerplate,
                story_pos,
                (forest.inherit(kind == HEADLINE, np.logical_or), 2),
            ),
        ]
        rows, n_features = [], 0
        for cross in feature_crosses:
            values, cardinalities = zip(*cross, strict=True)
            rows.append(
                n_features
                + np.ravel_multi_index(
                    [value.astype(int) for value in values], cardinalities
                )
            )
            n_features += int(np.prod(cardinalities))
        return np.array(rows), n_features

    def _trusted_furniture_marks(self) -> np.ndarray:
        """Return a mask of nodes marked as boilerplate, excluding whole-article wrappers and the article's own header."""
        forest, kind = self.forest, self.kind
        has_headline = forest.gather(kind == HEADLINE, np.logical_or)
        page_chars = self._all_chars[forest.root]
        is_wrapper = forest.gather(kind == MAIN, np.logical_or) | has_headline & (
            2 * self._all_chars > page_chars
        )
        is_wrapper |= (
            (kind == FORM)
            & (10 * self._all_chars > 9 * page_chars)
            & (page_chars > _STORY_CHARS)
        )
        in_article = forest.inherit((kind == ARTICLE) | (kind == MAIN), np.logical_or)
        has_heading = has_headline | forest.gather(kind == HEADING, np.logical_or)
        is_site_header = (self._mark == HEADER_MARK) & ~(in_article & has_heading)
        return (self._mark == FURNITURE_MARK) & ~is_wrapper | is_site_header

    def _core(self, node_prose: np.ndarray) -> np.ndarray:
        """Select the container with the most prose on each page, excluding prose in nested containers."""
        n_blocks = self.forest.gather((self.kind == TEXT).astype(int))
        containers = np.isin(self.kind, [PAGE, BOX, ARTICLE, MAIN, FORM])
        containers |= (self.kind == CELL) & (n_blocks > 1)
        # Treat a box that wraps a single text block as a paragraph rather than a container.
        containers &= (self.kind != BOX) | (n_blocks > 1)
        nearest_container = self.forest.inherit(
            np.where(containers, np.arange(len(containers)), 0), np.maximum
        )
        return self._heaviest(
            containers, np.bincount(nearest_container, node_prose, len(containers))
        )

    def _story(self, node_prose: np.ndarray, core: np.ndarray) -> np.ndarray:
        """Select the deepest element on each page that contains both the headline and enough other prose."""
        forest = self.forest
        is_headline = self.kind == HEADLINE
        indices = np.arange(len(core))
        distance = np.abs(
            indices - forest.gather(np.where(core, indices, 0), np.maximum)[forest.root]
        )
        headline = self._heaviest(
            is_headline & (forest.gather(node_prose) > 0), 1 / (1 + distance)
        )
        body_prose = forest.gather(
            np.where(forest.inherit(is_headline, np.logical_or), 0, node_prose)
        )
        has_enough_prose = body_prose >= np.minimum(
            _STORY_CHARS, body_prose[forest.root] / 4
        )
        return self._heaviest(
            forest.gather(headline, np.logical_or) & ~is_headline & has_enough_prose,
            1 + self._depth,
        )

    def _heaviest(self, eligible: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Select the eligible node with the highest positive weight on each page, if any. Ties go to the first node."""
        weight = np.where(eligible, weight, 0)
        best = np.lexsort((-weight, self.forest.root))[self.starts]
        mask = np.zeros(len(weight), bool)
        mask[best] = weight[best] > 0
        return mask

    def _places(self, is_ref: np.ndarray) -> np.ndarray:
        contains_ref = self.forest.gather(is_ref, np.logical_or)
        root = self.forest.root
        refs_seen = np.cumsum(is_ref)
        cases = [
            ~contains_ref[root],
            self.forest.inherit(is_ref, np.logical_or),
            contains_ref,
            refs_seen == refs_seen[root],
        ]
        return np.select(cases, [_NOWHERE, _INSIDE, _AROUND, _BEFORE], _AFTER)


def _bucketize(
    values: np.ndarray, bin_edges: Sequence[float]
) -> tuple[np.ndarray, int]:
    return np.digitize(values, bin_edges), len(bin_edges) + 1
