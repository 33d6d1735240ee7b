"""Tests for text statistics, learned decision lists and quality filtering. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    is_jvm_only_plan,
    collect_column,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    count_shuffles,
    collect_rows,
    drop_keys,
)
from tremorlake.llm import queries, sql
from tremorlake.llm.corpus import read_table
from tremorlake.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tremorlake.llm.quality import (
    drop_low_quality_documents,
    fit_quality_rules,
    evaluate_quality,
)

SYMBOL_RATIO_RULE = Rule((Condition("symbols_per_word", True, 0.5),))
UPPERCASE_RULE = Rule(
    (Condition("capital_share", True, 0.5), Condition("n_words", False, 100.0))
)


def test_base_counts_match_reference_sql_and_base_failures_override_decision_list(
    corpus,
):
    results = collect_rows(corpus.run(queries.quality_verdicts))
    assert_same_rows(
        [drop_keys(row, "kept", "failed_rule") for row in results],
        corpus.sql(sql.BASE_QUALITY_COUNTS),
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["failed_rule"] is None)
        for row in results
    )


def test_learned_rules_generalize_to_holdout_set(spark, corpus):
    docs_df, labels_df = (
        read_table(spark, corpus.folder, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_rows = collect_rows(
        evaluate_quality(
            docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
        ).drop("text")
    )
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        flagged = [
            row["failed_rule"] is not None
            for row in holdout_rows
            if row["quality"] == quality
        ]
        assert flagged.count(quality == 0) >= min_recall * len(flagged) > 20


def test_sequential_covering_recovers_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(1)
    train_features, holdout_features = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.95)

    rules = learn_decision_list(
        train_features, compute_true_labels(train_features) ^ (rng.random(4000) < 0.02)
    ).rules
    assert {
        "".join(sorted(condition.feature for condition in rule.conditions[:2]))
        for rule in rules
    } >= {"ab"}
    assert (
        len(rules) <= 4
        and np.mean(
            np.any([rule.holds(holdout_features) for rule in rules], axis=0)
            == compute_true_labels(holdout_features)
        )
        > 0.99
    )


def test_learns_no_rules_from_single_class_or_constant_feature():
    for labels in ([], [True] * 9, [False] * 9, [True, False] * 9):
        assert (
            learn_decision_list({"a": np.ones(len(labels))}, np.array(labels, bool))
            == DecisionList()
        )


def test_reports_first_matching_rule(spark):
    texts = [
        generate_text(1),
        generate_text(1).upper(),
        generate_text(1).upper().replace(" ", "# "),
        generate_text(1, 200).upper(),
        "Ab Ab é, 12",
    ]
    evaluated_df = evaluate_quality(
        documents(spark, texts), DecisionList((SYMBOL_RATIO_RULE, UPPERCASE_RULE))
    )
    uppercase_rule_text = "capital_share > 0.5 AND n_words <= 100.0"
    assert collect_column(evaluated_df, "failed_rule") == [
        None,
        uppercase_rule_text,
        "symbols_per_word > 0.5",
        None,
        None,
    ]
    assert tuple(
        evaluated_df.filter("doc_id = 4")
        .select("n_capitals", "n_non_letters", "n_echo_words")
        .first()
    ) == (2, 3, 1)


def test_counts_repeated_ngram_at_end_of_long_text(spark):
    texts = [f"a b c d e {generate_text(2, 200_000)} a b c d e", "go " * 200_000]
    assert collect_column(
        evaluate_quality(documents(spark, texts), DecisionList()), "n_repeat_words"
    ) == [10, 200_000]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (3, None),
        (4, "# $ % & | < > * ## $$"),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "n_words", "Kept", "quality"
    )
    labels_df = make_df(
        spark,
        [(1, 1), (1, 1), (None, 0), (3, None), (4, 0), (4, 1)],
        "doc_id bigint, quality int",
    )
    assert (
        fit_quality_rules(docs_df, labels_df)
        == fit_quality_rules(docs_df.limit(0), labels_df)
        == DecisionList()
    )

    results = collect_rows(
        evaluate_quality(docs_df, DecisionList((SYMBOL_RATIO_RULE,)))
    )
    assert [row["kept"] for row in results] == [True, True, True, False, False]
    assert_passthrough_columns_preserved(results)
    assert_same_rows(
        drop_low_quality_documents(docs_df, DecisionList((SYMBOL_RATIO_RULE,))),
        docs_df.limit(3),
    )
    assert evaluate_quality(docs_df.filter(F.lit(False)), DecisionList()).isEmpty()


def test_quality_filter_is_jvm_only_and_does_not_shuffle(spark, corpus):
    filtered_df = drop_low_quality_documents(
        read_table(spark, corpus.folder, "documents"),
        DecisionList((SYMBOL_RATIO_RULE, UPPERCASE_RULE)),
    )
    assert is_jvm_only_plan(filtered_df) and count_shuffles(filtered_df) == 0
