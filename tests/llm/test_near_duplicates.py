"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import make_df, collect_rows, collect_tuples
from tremorlake.llm import queries, sql
from tremorlake.llm.minhash import SimilarityConfig, sketches
from tremorlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingles = [
        set(
            zip(
                *(text.split()[offset:] for offset in range(shingle_size)), strict=False
            )
        )
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_clusters_match_reference_sql(corpus):
    corpus.check(queries.near_duplicate_documents, sql.NEAR_DUPLICATE_CLASSES)


def test_matches_brute_force_when_skewed_cluster_spans_many_blocks(spark):
    rng = random.Random(2)
    original = generate_text(1, 150)
    edit_chain = [generate_text(2, 100)]
    variants = [apply_random_edits(original, rng, rng.randrange(7)) for _ in range(300)]
    variants += [apply_random_edits(rng.choice(variants), rng, 2) for _ in range(100)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    # The prefixes have 100, 80 and 63 shingles: 80/100 is exactly at the Jaccard threshold, and 63/80 is just below it.
    prefixes = [
        " ".join(generate_text(3, 104).split()[:n_words]) for n_words in (104, 84, 67)
    ]
    texts = [
        *variants,
        *edit_chain,
        *(f"{generate_text(4, 40)} {generate_text(seed, 20)}" for seed in range(5, 90)),
        *prefixes,
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts, 5, 80)
    cluster_sizes = sorted(Counter(row[2] for row in expected).values())
    assert (
        cluster_sizes[-1] > 200
        and cluster_sizes[-2] == 21
        and cluster_sizes.count(2) > 10
    )
    assert (
        collect_tuples(cluster_near_duplicates(documents(spark, texts), block_nodes=40))
        == expected
    )


def test_minhash_collisions_have_binomial_mean_and_variance():
    config, texts = SimilarityConfig(1, 85), []
    for pair_id in range(1000):
        words = [f"{pair_id}-{i}" for i in range(100)]
        texts += [" ".join(words[:93]), " ".join(words[8:])]
    signatures = np.array(sketches(pa.array(texts), config)[2].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.5)
    assert collisions.var() == pytest.approx(128 * 0.85 * 0.15, rel=0.15)
    assert collisions.min() >= config.least_matches() > 80


def test_rejects_config_with_insufficient_recall():
    assert SimilarityConfig(percent=100).least_matches() == 128
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(percent=10, n_coordinates=16)


def test_keeps_one_document_per_cluster_with_nulls_duplicates_long_texts_and_conflicting_columns(
    spark,
):
    prefix = generate_text(1, 60_000)
    suffix = generate_text(2, 20_000)
    expected_rows = [
        (None, "copy"),
        (None, "copy"),
        (1, "copy"),
        (3, None),
        (4, None),
        (5, " "),
    ]
    expected_rows += [(6, prefix), (7, f"{prefix} {suffix}"), (9, "a"), (9, "b")]
    duplicate_rows = [
        (1, "copy"),
        (2, "COPY"),
        (2, "COPY"),
        (3, None),
        (8, f"{prefix} changed {suffix}"),
        (10, "b"),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, expected_rows + duplicate_rows, "doc_id int, text string"),
        "kept",
        "signature",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and Counter(
        collect_tuples(deduplicated_df, "doc_id", "text")
    ) == Counter(expected_rows)


def test_empty_input_produces_no_clusters(spark):
    assert not collect_rows(cluster_near_duplicates(documents(spark, [])))
