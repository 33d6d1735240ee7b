"""Main content extraction from web pages, using a graphical model over their element trees.

Each node is boilerplate (`_FURNITURE`), content, or mixed. Node features provide the unary
potentials, parent-child potentials couple adjacent nodes, and belief propagation over the tree
computes the exact probability that each text block is content.
"""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.names import column
from tremorlake.llm.columns import with_python_columns
from tremorlake.llm.html_blocks import TEXT, BlockTree
from tremorlake.llm.html_features import PageForest
from tremorlake.llm.sampling import sample_bottom_k
from tremorlake.llm.tree_model import TreeModel, fit_tree_model

MAX_PAGES, MAX_PAGE_BYTES = 2000, 200_000

_STATES = range(3)
_FURNITURE, _CONTENT, _MIXED = _STATES


def sample_pages(
    pages: DataFrame,
    max_pages: int,
    max_page_bytes: int = MAX_PAGE_BYTES,
    html: str = "html",
) -> DataFrame:
    """Sample up to `max_pages` distinct pages of at most `max_page_bytes` each, by the hash of their HTML."""
    has_valid_size = F.octet_length(column(html)).between(1, max_page_bytes)
    return sample_bottom_k(
        pages, F.when(has_valid_size, F.xxhash64(column(html))), max_pages
    )


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Derive weak labels (`html`, `main_text`) from pages that have exactly one article element with text."""
    pages = pages.select(column(html).alias("html"))
    labeled_pages = with_python_columns(
        pages,
        [_whole(F.col("html"))],
        "main_text string",
        lambda: _extract_article_texts,
    )
    return labeled_pages.filter("main_text != ''")


def fit_content_model(
    labeled_pages: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
    penalty: float = 1.0,
    n_steps: int = 80,
) -> TreeModel:
    """Train a model on pages (`html`, `main_text`), where each line of `main_text` is a content block.

    The model is fitted to a bounded sample from `sample_pages`. Pages are parsed and labeled on the
    executors, and only the labeled tree structures are collected. Pages with a null `main_text` or
    without HTML are ignored. With no training data, the model keeps all text.
    """
    labeled_pages = labeled_pages.select("html", "main_text").filter(
        "main_text is not null"
    )
    sample = sample_pages(labeled_pages, max_pages, max_page_bytes)
    inputs = [_whole(F.col("html")), _whole(F.col("main_text"))]
    schema = "nodes binary, is_content array<boolean>"
    tree_table = (
        with_python_columns(sample, inputs, schema, lambda: _build_labelled_trees)
        .select("nodes", "is_content")
        .toArrow()
    )
    trees = [
        np.frombuffer(nodes, np.int32).reshape(-1, 6)
        for nodes in tree_table["nodes"].to_pylist()
    ]
    pages = PageForest(trees or [_to_node_array(BlockTree(""))])

    is_text = pages.kind == TEXT
    is_content = np.zeros_like(is_text)
    is_content[is_text] = [
        flag for flags in tree_table["is_content"].to_pylist() for flag in flags
    ]
    has_content = pages.forest.gather(is_content, np.logical_or)
    has_boilerplate = pages.forest.gather(is_text & ~is_content, np.logical_or)
    states = np.select([~has_content, has_boilerplate], [_FURNITURE, _MIXED], _CONTENT)
    features, n_features = pages.features()
    return fit_tree_model(
        pages.forest,
        features,
        states,
        (n_features, len(_STATES)),
        penalty,
        n_steps if trees else 0,
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5, html: str = "html"
) -> DataFrame:
    """Add `text`: the blocks with a content probability of at least `threshold`, in page order, one per line.

    Also adds `n_blocks`, `n_kept_blocks` and `confidence`. The confidence is the probability of the
    least certain prediction on the page, which is useful for prioritizing pages to label.

    The full HTML is parsed, even if it is long, deeply nested or malformed. Null or empty HTML
    yields empty text and a confidence of 1. Each page, including duplicates, is processed
    independently, without a shuffle. Existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    schema = "text string, n_blocks int, n_kept_blocks int, confidence double"
    return with_python_columns(
        pages,
        [_whole(column(html))],
        schema,
        lambda: partial(_extract_batch, model, threshold),
    )


def _whole(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _to_node_array(tree: BlockTree) -> np.ndarray:
    return np.array(tree.nodes, np.int32)


def _parse_pages(htmls: pa.Array) -> tuple[PageForest, list[list[str]]]:
    trees = [BlockTree(html) for html in htmls.to_pylist()]
    return PageForest([_to_node_array(tree) for tree in trees]), [
        tree.texts for tree in trees
    ]


def _split_by_page(
    block_values: np.ndarray, texts: list[list[str]]
) -> list[np.ndarray]:
    return np.split(block_values, np.cumsum([len(blocks) for blocks in texts])[:-1])


def _extract_article_texts(htmls: pa.Array) -> Sequence:
    pages, texts = _parse_pages(htmls)
    article_masks = _split_by_page(pages.marked_as_article()[pages.kind == TEXT], texts)
    return [
        [
            "\n".join(compress(blocks, mask))
            for blocks, mask in zip(texts, article_masks, strict=True)
        ]
    ]


def _build_labelled_trees(htmls: pa.Array, main_texts: pa.Array) -> Sequence:
    rows = []
    for html, main_text in zip(htmls.to_pylist(), main_texts.to_pylist(), strict=True):
        tree = BlockTree(html)
        is_content = np.zeros(len(tree.texts), bool)
        # Sequence alignment distinguishes an article line from an identical line in an ad.
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        for start, _, length in SequenceMatcher(
            None, tree.texts, lines, autojunk=False
        ).get_matching_blocks():
            is_content[start : start + length] = True
        rows.append((_to_node_array(tree).tobytes(), is_content))
    return list(zip(*rows, strict=True))


def _extract_batch(model: TreeModel, threshold: float, htmls: pa.Array) -> Sequence:
    pages, texts = _parse_pages(htmls)
    marginals = model.marginals(pages.forest, pages.features()[0])[0][
        pages.kind == TEXT
    ]
    content_probs = marginals[:, _CONTENT] / (
        marginals[:, _CONTENT] + marginals[:, _FURNITURE]
    )
    rows = []
    for blocks, block_probs in zip(
        texts, _split_by_page(content_probs, texts), strict=True
    ):
        is_content = block_probs >= threshold
        confidence = np.where(is_content, block_probs, 1 - block_probs).min(initial=1.0)
        rows.append(
            (
                "\n".join(compress(blocks, is_content)),
                len(blocks),
                int(is_content.sum()),
                float(confidence),
            )
        )
    return list(zip(*rows, strict=True))
