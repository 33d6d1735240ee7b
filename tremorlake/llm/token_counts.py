"""Exact token counting that skips the tokenizer's merges for pre-tokens known to encode as a single token."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremorlake.functions.names import column
from tremorlake.llm.columns import BatchFunction, with_python_columns
from tremorlake.llm.vocabularies import READERS, Vocabulary

# Limits for the per-task token count cache: number of words, and bytes per word.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 600_000, 64
# The Latin letters lie below this code point. None of them combines with the preceding character.
_END_OF_LATIN = 0x250

# Split pattern for BPE vocabularies with an end-of-word suffix. Its pre-tokens never contain whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A word boundary occurs where whitespace begins, or where one of these punctuation marks follows a letter a-z.
_CLOSING_MARKS = ".,;:!?"
# Normalisation and pre-tokenisation steps that never look across a word boundary.
_WORD_LEVEL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]
# Word-level steps that also always end a pre-token at a word boundary.
_WORD_SPLITTING_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, matching the count from the library for the file at `tokenizer_path`.

    The library is `tokenizers` for .json, `sentencepiece` for .model and `tiktoken` for .tiktoken. A special
    token string in the text counts as one token with `tokenizers`, and as ordinary text with the others.

    No special tokens are added, and text is never truncated or padded. Null or empty text has
    0 tokens. Rows are counted independently, without a shuffle. The file is read on the driver and
    broadcast along with its single-token strings, so executors do not need access to it. An existing
    `n_tokens` column is replaced, and empty input gives an empty result.
    """
    path = Path(tokenizer_path)
    if path.suffix not in (".json", *READERS):
        raise ValueError(f"{path.name} is no kind of tokenizer file that can be read")
    broadcast_fn = (
        _broadcast_vocabulary if path.suffix in READERS else _broadcast_tokenizer
    )
    utf8 = F.make_valid_utf8(F.coalesce(column(text_col), F.lit(""))).cast("binary")
    return with_python_columns(
        docs,
        [utf8],
        "n_tokens bigint",
        broadcast_fn(docs.sparkSession.sparkContext, path),
    )


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as a single token, verified by encoding each vocabulary string on its own.

    Vocabulary membership is not enough: the merges may produce a different split first, and a subword
    that only occurs inside words gets the end-of-word suffix when encoded alone.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    tokenize = tokenizer.model.tokenize
    return frozenset(
        candidate for candidate in candidates if len(tokenize(candidate)) == 1
    )


def can_count_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether splitting at word boundaries is known to be safe. If not, texts are pre-tokenised whole."""

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    config = json.loads(tokenizer.to_str())
    stages = [
        stage for stage in (config["normalizer"], config["pre_tokenizer"]) if stage
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers", stage.get("pretokenizers", [stage]))
    ]
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(rf"[\s{_CLOSING_MARKS}]", token["content"])
        for token in config["added_tokens"]
    )
    is_word_level = all(
        matches_any(step, _WORD_LEVEL_NORMALISERS + _WORD_SPLITTING_PRE_TOKENIZERS)
        for step in steps
    )
    return (
        is_word_level
        and any(matches_any(step, _WORD_SPLITTING_PRE_TOKENIZERS) for step in steps)
        and not may_span_words
    )


def _broadcast_tokenizer(
    context: SparkContext, path: Path
) -> Callable[[], BatchFunction]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if getattr(tokenizer.model, "dropout", None):
        raise ValueError("a tokenizer with dropout has no fixed token counts")
    fast_path_args = (
        (_white_space(), _build_char_translation_table(tokenizer))
        if can_count_by_word(tokenizer)
        else (None, {})
    )
    counter_args_bc = context.broadcast(
        (tokenizer, whole_tokens(tokenizer), *fast_path_args)
    )
    return lambda: _TokenCounter(*counter_args_bc.value).count_texts


def _broadcast_vocabulary(
    context: SparkContext, path: Path
) -> Callable[[], BatchFunction]:
    reader = READERS[path.suffix]
    content = path.read_bytes()
    content_bc = context.broadcast(content)
    whole_tokens_bc = context.broadcast(reader(content).whole_tokens())
    return lambda: _make_vocabulary_counter(
        reader(content_bc.value), whole_tokens_bc.value
    )


def _make_vocabulary_counter(
    vocabulary: Vocabulary, whole: frozenset[str]
) -> BatchFunction:
    def count_part(part: str) -> int:
        return len(vocabulary.encode(part))

    count_cached = lru_cache(_REMEMBERED_WORDS)(count_part)

    def count_text(text: bytes) -> int:
        parts = vocabulary.split(text.decode())
        to_encode = [part for part in parts if part not in whole]
        n_tokens = sum(
            (
                count_cached(part)
                if len(part.encode()) <= _REMEMBERED_BYTES
                else count_part(part)
            )
            for part in to_encode
        )
        return len(parts) - len(to_encode) + n_tokens

    return lambda texts: [list(map(count_text, texts.to_pylist()))]


def _white_space() -> list[bytes]:
    return [
        character.encode()
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
    ]


def _build_char_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter, and a leading space, to its representation within a pre-token.

    A word made only of these letters is one pre-token, so it can be translated without calling the library.
    """

    def get_pre_tokens(text: str) -> list[str]:
        return _pre_tokenize(tokenizer, _normalise(tokenizer, text))

    letters = (letter for letter in map(chr, range(_END_OF_LATIN)) if letter.isalpha())
    pieces_by_code = {ord(letter): get_pre_tokens(f"a{letter}a") for letter in letters}
    char_map = {
        code: pieces[0][1:-1]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }
    return char_map | {ord(" "): get_pre_tokens(" a")[0][:-1]}


def _normalise(tokenizer: Tokenizer, text: str) -> str:
    return (
        normalizer.normalize_str(text) if (normalizer := tokenizer.normalizer) else text
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )


class _TokenCounter:
    """Per-task token counter for a JSON tokenizer. Processes each distinct word in a batch once."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        whole: frozenset[str],
        white_space: list[bytes] | None,
        char_map: dict[int, str],
    ):
        self._tokenizer = tokenizer
        self._whole = whole
        self._white_space = white_space
        self._spellings = char_map
        letters = "".join(map(chr, char_map)).replace(" ", "")
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._merge = tokenizer.model.tokenize
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, int] = {}

    def count_texts(self, texts: pa.BinaryArray) -> Sequence:
        texts = texts.cast(pa.large_binary())
        _, offsets, content = texts.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        word_ends = self._word_ends(content[text_offsets[0] : text_offsets[-1]])
        splits = np.sort(
            np.concatenate([text_offsets, text_offsets[0] + word_ends]), kind="stable"
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, [None, pa.py_buffer(splits), content]
        )
        words = words.dictionary_encode()

        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                self._known.get(word) or self._count_word(word)
                for word in distinct_words
            ],
            np.int64,
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts[words.indices.to_numpy()])]
        )
        return [np.diff(cumulative_counts[np.searchsorted(splits, text_offsets)])]

    def _word_ends(self, content: pa.Buffer) -> np.ndarray:
        if self._white_space is None:
            return np.empty(0, np.int64)
        data = np.frombuffer(content, np.uint8)
        space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        prev_bytes = np.zeros(len(space_offsets), np.int64)
        is_boundary = np.ones(len(space_offsets), bool)
        for length in (1, 2, 3):
            prev_bytes |= data[np.maximum(space_offsets - length, 0)].astype(
                np.int64
            ) << 8 * (length - 1)
            is_boundary &= ~np.isin(
                prev_bytes,
                [int.from_bytes(ws) for ws in self._white_space if len(ws) == length],
            )
        pre_punct_offsets = np.flatnonzero(
            np.isin(data[1:], list(_CLOSING_MARKS.encode()), kind="sort")
        )
        follows_letter = (data[pre_punct_offsets] >= ord("a")) & (
            data[pre_punct_offsets] <= ord("z")
        )
        return np.concatenate(
            [space_offsets[is_boundary], pre_punct_offsets[follows_letter] + 1]
        )

    def _count_word(self, word: bytes) -> int:
        raw = word.decode()
        count = (
            self._count_piece(raw.translate(self._spellings))
            if self._is_plain(raw)
            else self._count_mixed(raw)
        )
        if len(word) <= _REMEMBERED_BYTES:
            self._known[word] = count
        return count

    def _count_mixed(self, raw: str) -> int:
        normalised = _normalise(self._tokenizer, raw)
        if any(token in raw or token in normalised for token in self._added):
            return len(self._tokenizer.encode(raw, add_special_tokens=False))
        return sum(map(self._count_piece, _pre_tokenize(self._tokenizer, normalised)))

    def _count_piece(self, pre_token: str) -> int:
        return 1 if pre_token in self._whole else len(self._merge(pre_token))
