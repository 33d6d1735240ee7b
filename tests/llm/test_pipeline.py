"""End-to-end tests of the pipeline from raw documents to shards, using a synthetic corpus."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, add_conflicting_columns, write_corpus
from tests.support import collect_rows
from tremorlake.llm.corpus import read_table
from tremorlake.storage.scratch import materialize

QUESTION = generate_text(900, 15)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = {i: generate_text(i) for i in range(100)} | {
        None: generate_text(100),
        101: generate_text(101, 50_000),
    }
    low_quality = {
        200 + i: generate_text(200 + i).replace(" ", "$$$ ") for i in range(9)
    } | {210: None, 211: ""}
    duplicates = {300: clean[0], 301: clean[1] + " more"}
    contaminated = {
        400: f"{generate_text(400)} {QUESTION.upper().replace('É', 'é')} {generate_text(401, 200)}"
    }
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (2, clean[2])]
    tables = {
        "documents": [
            (doc_id, text, None, "big" if doc_id == 101 else None, None)
            for doc_id, text in texts
        ],
        "labels": [
            (doc_id, int(doc_id < 200), None)
            for doc_id in (*range(40), *range(200, 206))
        ],
        "benchmark": [(1, QUESTION)],
    }
    corpus_dir = write_corpus(spark, tmp_path, tables).folder

    docs_df = add_conflicting_columns(
        read_table(spark, corpus_dir, "documents"),
        "kept",
        "spans",
        "copy",
        "component_id",
    )
    input_columns = docs_df.columns
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        id_counts_by_stage[name] = Counter(
            row["doc_id"] for row in collect_rows(docs_df.select("doc_id"))
        )
        assert docs_df.columns == input_columns + ["shard"] * (name == "sharding")

    assert id_counts_by_stage["quality_rules"] == Counter(
        [*clean, *duplicates, *contaminated, 2]
    )
    assert id_counts_by_stage["near_dedup"] == Counter([*clean, *contaminated])
    assert id_counts_by_stage["decontamination"] == Counter([*clean])
    assert (
        id_counts_by_stage["mixing"].keys() <= clean.keys()
        and 180 < id_counts_by_stage["mixing"].total() < 300
    )
    assert id_counts_by_stage["sharding"] == id_counts_by_stage["mixing"]


def test_rejects_existing_output_path_before_reading_corpus(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{tmp_path}/no-corpus", output=str(tmp_path))


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards_df = write_corpus(spark, tmp_path, {}).run(corpus_pipeline.run)
    assert shards_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
    ] and not collect_rows(shards_df)
