"""Tests for token counts against the reference tokenizer libraries, using prose and random adversarial strings."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    collect_column,
    add_conflicting_columns,
)
from tests.support import make_df, count_shuffles, collect_rows, collect_tuples
from tremorlake.llm import queries
from tremorlake.llm.token_counts import count_tokens, can_count_by_word, whole_tokens
from tremorlake.llm.vocabularies import BYTE_LEVEL_PATTERN, READERS

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b.,.,!?';:-_019aeSTJÉéßΣİǅ中🌋\u0301\u030c\u1100\u1161\x00",
    *[
        "the",
        "The",
        "'s",
        "'LL",
        "token",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|end",
    ],
]


@pytest.fixture
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "set TOKENIZER_DIR to the folder with the tokenizer files"
    )


def reference_token_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(tokens) for tokens in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_adversarial_and_long_texts(
    spark, tokenizer_dir, name
):
    rng = random.Random(1)
    path = f"{tokenizer_dir}/{name}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(5000)
        ),
    ]
    assert can_count_by_word(Tokenizer.from_file(path))
    assert collect_column(
        count_tokens(documents(spark, texts), path), "n_tokens"
    ) == reference_token_counts(path, texts)


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    lines = map(str.split, Path(path).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name",
    ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"],
)
def test_counts_match_sentencepiece_and_tiktoken(spark, tokenizer_dir, name):
    rng = random.Random(2)
    path = f"{tokenizer_dir}/{name}"
    fragments = [*TEXT_FRAGMENTS, *"     \u2581\ufffdя", "<s>", "<0x41>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    encode = load_reference_encoder(path)
    expected = [len(encode(text or "")) for text in texts]
    assert (
        collect_column(count_tokens(documents(spark, texts), path), "n_tokens")
        == expected
    )


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
def test_only_rare_words_require_bpe_merges(tokenizer_dir, name):
    path = Path(tokenizer_dir, name)
    vocabulary = READERS[path.suffix](path.read_bytes())
    multi_token_words = (
        set(vocabulary.split("the ground shook in Qzxvarn last night"))
        - vocabulary.whole_tokens()
    )
    assert [word.strip() for word in multi_token_words] == ["Qzxvarn"]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="vocab.txt"):
        count_tokens(documents(spark, ["a"]), "vocab.txt")


def test_query_reports_byte_count_token_count_and_over_limit_flag(
    corpus, tokenizer_dir
):
    docs = corpus.sql(
        "select doc_id, coalesce(text, '') as text from documents order by doc_id"
    )
    counts = reference_token_counts(
        f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", [row["text"] for row in docs]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 2048)
        for row, n in zip(docs, counts, strict=True)
    ]
    assert collect_tuples(corpus.run(queries.document_token_counts)) == expected


def test_whole_tokens_excludes_vocabulary_entries_unreachable_by_merges(
    spark, tmp_path
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            ["a", "b", "c", " ", "bc", "ab", "abc", "c ", "c a"]
        )
    }
    tokenizer = Tokenizer(
        models.BPE(
            vocabulary, [("b", "c"), ("a", "b"), ("ab", "c"), ("c", " "), ("c ", "a")]
        )
    )
    assert whole_tokens(tokenizer) == vocabulary.keys() - {"abc"}

    # Counts must stay exact even when tokens span spaces and the tokenizer has truncation enabled.
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("|")
    tokenizer.enable_truncation(2)
    tokenizer.save(path := f"{tmp_path}/tokenizer.json")
    assert not can_count_by_word(tokenizer)
    assert collect_column(
        count_tokens(documents(spark, ["abc|ab|c a", ""]), path), "n_tokens"
    ) == [4, 0]


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(
    spark, tokenizer_dir
):
    docs_df = add_conflicting_columns(
        make_df(
            spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id bigint, text string"
        ),
        "n_tokens",
    )
    counts_df = count_tokens(
        docs_df.coalesce(3), f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    )
    assert (
        collect_tuples(counts_df, "doc_id", "n_tokens") == [(None, 0), (1, 2), (1, 2)]
        and count_shuffles(counts_df) == 0
    )
    assert_passthrough_columns_preserved(collect_rows(counts_df))
    assert not collect_rows(
        count_tokens(docs_df.limit(0), f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    )
