"""Tokenizer loaders for SentencePiece models and tiktoken rank files, with their pre-tokenization rules."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from typing import NamedTuple

import sentencepiece
import tiktoken

# Pre-tokenization pattern for byte-level BPE vocabularies; rank files do not include one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Safe split points: positions that are always match boundaries of the pattern above.
_BYTE_LEVEL_SPLIT_PATTERN = r"(?<=\S)(?=[ \n])|(?<=[a-z])(?=[.,;:!?])"
# SentencePiece's whitespace marker.
_SENTENCEPIECE_SPACE = "▁"


class Vocabulary(NamedTuple):
    """A tokenizer for which applying `encode` to each pre-token from `split` preserves the total token count."""

    strings: list[str]
    split: Callable[[str], list[str]]
    encode: Callable[[str], list[int]]

    def whole_tokens(self) -> frozenset[str]:
        """Return the `strings` that encode to exactly one token in isolation."""
        return frozenset(
            string for string in self.strings if len(self.encode(string)) == 1
        )


def sentencepiece_model(content: bytes) -> Vocabulary:
    """Load a SentencePiece model, pre-tokenizing on single spaces, which the model restores as a prefix.

    A split requires both adjacent characters to be unchanged by normalisation. Splitting is disabled
    if any piece spans multiple words, or if the scores are not BPE ranks, because non-integer scores
    round differently when summed per pre-token.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(piece_id) for piece_id in range(len(model))]
    has_bpe_ranks = all(
        model.get_score(piece_id).is_integer() for piece_id in range(len(model))
    )
    can_split = has_bpe_ranks and not any(
        _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE) for piece in pieces
    )

    characters = (
        piece
        for piece in pieces
        if can_split and len(piece) == 1 and piece != _SENTENCEPIECE_SPACE
    )
    stable_chars = "".join(
        re.escape(char)
        for char in characters
        if model.normalize(f"{char} {char}") == 2 * (_SENTENCEPIECE_SPACE + char)
    )
    split_pattern = re.compile(
        f" (?<=[{stable_chars}] )(?=[{stable_chars}])" if stable_chars else "(?!)"
    )
    return Vocabulary(
        [piece.removeprefix(_SENTENCEPIECE_SPACE) for piece in pieces],
        split_pattern.split,
        model.encode,
    )


def rank_file(content: bytes) -> Vocabulary:
    """Load a rank file (one Base64 token and rank per line) using `BYTE_LEVEL_PATTERN` and no special tokens."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    strings = [token.decode(errors="ignore") for token in ranks]
    return Vocabulary(
        strings, re.compile(_BYTE_LEVEL_SPLIT_PATTERN).split, encoding.encode_ordinary
    )


READERS = {".model": sentencepiece_model, ".tiktoken": rank_file}
