"""Tests for mixing sources to target weights with Poisson resampling."""

from __future__ import annotations

import math
from collections import Counter
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_passthrough_columns_preserved,
    is_jvm_only_plan,
    add_conflicting_columns,
)
from tests.support import make_df, group_rows, collect_rows, collect_tuples
from tremorlake.llm.mixing import mix_sources, plan_mixture


def make_documents(spark, n_docs, source_expr, n_partitions=4):
    ids_df = spark.range(n_docs, numPartitions=n_partitions)
    return ids_df.selectExpr("id as doc_id", f"{source_expr} as source", "'ab' as text")


def make_sampling_rates(spark, **rates_by_source):
    return make_df(spark, rates_by_source.items(), "source string, rate double")


def test_sampling_rates_follow_explicit_weights_or_temperature_scaled_sizes(spark):
    rows = [
        ("a", "x" * 60),
        ("a", "x" * 30),
        (None, "x" * 10),
        ("hollow", None),
        ("hollow", ""),
    ]
    docs_df = make_df(spark, rows, "source string, text string")
    weighted_plan_df = plan_mixture(
        docs_df, {"a": 1, None: 1, "hollow": 5, "absent": 5}, epochs=1.8
    )
    assert collect_tuples(weighted_plan_df) == [
        (None, 1, 10, 0.5, 9.0),
        ("a", 2, 90, 0.5, 1.0),
        ("hollow", 2, 0, 0.0, 0.0),
    ]
    default_shares = dict(
        collect_tuples(plan_mixture(docs_df), "source", "target_share")
    )
    assert default_shares == pytest.approx({None: 0.25, "a": 0.75, "hollow": 0})
    assert collect_tuples(plan_mixture(docs_df, {}), "rate") == [(0.0,)] * 3
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(docs_df, {"a": -1})


def test_copy_counts_are_poisson_distributed_and_sources_are_interleaved(spark):
    docs_df = make_documents(spark, 40_000, "if(id < 20000, 'rare', 'often')")
    mixed_df = mix_sources(docs_df, make_sampling_rates(spark, rare=0.3, often=2.5))
    assert is_jvm_only_plan(mixed_df)
    rows = collect_rows(mixed_df)
    for source, rate in (("rare", 0.3), ("often", 2.5)):
        copy_histogram = Counter(
            Counter(row["doc_id"] for row in rows if row["source"] == source).values()
        )
        for count in range(1, 8):
            expected = 20_000 * math.exp(-rate) * rate**count / math.factorial(count)
            assert abs(copy_histogram[count] - expected) < 4 * math.sqrt(expected) + 1
    for copies in group_rows(rows, "doc_id").values():
        assert sorted(row["copy"] for row in copies) == list(
            range(copies[0]["n_copies"])
        )
    assert abs(correlation(range(len(rows)), [row["doc_id"] for row in rows])) < 0.02


def test_sampling_is_independent_of_partitioning_and_monotonic_in_rate(spark):
    def collect_shuffle_keys(rate, n_partitions):
        mixed_df = mix_sources(
            make_documents(spark, 500, "'a'", n_partitions),
            make_sampling_rates(spark, a=rate),
        )
        return set(collect_tuples(mixed_df, "shuffle_key"))

    assert (
        collect_shuffle_keys(1.0, 1)
        == collect_shuffle_keys(1.0, 5)
        < collect_shuffle_keys(1.5, 5)
    )


def test_upsamples_small_source_at_very_high_rate(spark):
    mixed_df = mix_sources(
        make_documents(spark, 2, "'a'"), make_sampling_rates(spark, a=100_000.0)
    )
    counts = (
        mixed_df.groupBy("doc_id").agg(F.count("*"), F.count_distinct("copy")).collect()
    )
    assert len(counts) == 2 and all(
        abs(n_rows - 100_000) < 1500 and n_rows == n_distinct
        for _, n_rows, n_distinct in counts
    )


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark):
    rows = [
        (1, None, "x" * 100_000),
        (1, None, "x" * 100_000),
        (None, None, None),
        (None, None, ""),
        (2, "other", "x"),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, source string, text string"),
        "copy",
        "rate",
        "size",
        "k",
    )
    mixed_rows = collect_rows(
        mix_sources(docs_df, plan_mixture(docs_df, {None: 1}, epochs=12))
    )
    assert_passthrough_columns_preserved(mixed_rows)
    assert {
        text and "long": len(group) / group[0]["n_copies"]
        for text, group in group_rows(mixed_rows, "text").items()
    } == {
        "long": 2,
        "": 1,
        None: 1,
    }
    assert not collect_rows(
        mix_sources(docs_df.limit(0), plan_mixture(docs_df.limit(0)))
    )
