"""Document quality filtering using two fixed heuristics and interpretable rules learned from labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.names import column
from tremorlake.llm.columns import with_struct_fields
from tremorlake.llm.decision_list import DecisionList, learn_decision_list
from tremorlake.llm.sampling import sample_bottom_k
from tremorlake.llm.text_statistics import features, compute_text_counts
from tremorlake.storage.scratch import Scratch

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DecisionList:
    """Learn rules that flag low-quality documents from `labels` (`doc_id`, `quality`: 0 low, 1 high).

    The rules are fitted to the text statistics of at most `max_examples` labeled documents, sampled
    by ID hash; no text is collected to the driver. Null IDs and labels are ignored, as are documents
    with conflicting labels. Examples are deduplicated by ID. Unless both classes are present, the
    decision list is empty and flags nothing.
    """
    docs = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    consistent_labels = (
        labels.groupBy(column(doc_id).alias("doc_id"))
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .select(
            "doc_id",
            (F.col("lowest").cast("int") == 0).alias("poor"),
            F.xxhash64("doc_id").alias("draw"),
        )
    )
    feature_cols = features()
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = sample_bottom_k(
            scratch.keep(consistent_labels.join(docs, "doc_id", "left_semi")),
            F.col("draw"),
            max_examples,
        )
        docs_with_counts = with_struct_fields(
            docs.join(F.broadcast(sampled_labels), "doc_id"),
            compute_text_counts(F.col("text")),
        )
        deduplicated_df = docs_with_counts.groupBy("draw", "poor").agg(
            F.max(F.array(*feature_cols.values())).alias("values")
        )
        examples = sorted(deduplicated_df.collect())
    feature_matrix = np.array([example["values"] for example in examples]).reshape(
        -1, len(feature_cols)
    )
    is_low_quality = np.array([example["poor"] for example in examples], bool)
    return learn_decision_list(
        dict(zip(feature_cols, feature_matrix.T, strict=True)), is_low_quality
    )


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add the counts from `compute_text_counts` and quality results, using only built-in expressions and no shuffle.

    - `base_failed`: the text has fewer than 10 words, or more than 20% of them are in repeated 5-grams.
    - `failed_rule`: the first matching rule in `rules`, as text, or null.
    - `kept`: the document passed both checks.

    Texts are never truncated. A null or blank text has no words and therefore fails. Rows are
    evaluated independently, so duplicates get the same result, and other columns have no effect.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        with_struct_fields(docs, compute_text_counts(column(text)))
        .withColumns(
            {"base_failed": base_failed, "failed_rule": rules.first_match(features())}
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only the input columns."""
    packed_df = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    return evaluate_quality(packed_df, rules).filter("kept").select("row.*")
