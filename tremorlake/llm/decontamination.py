"""Detect passages from benchmark questions and answers in documents using an Aho-Corasick automaton.

N-gram windows overlap, so indexing full 10-grams would store each item ten times. The automaton
indexes anchors instead: half-window n-grams, spaced so that every window contains one. When an
anchor matches, the few candidate windows around it are verified by exact lookup.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.binding import let
from tremorlake.functions.names import column, unique_temp_names
from tremorlake.llm.columns import BatchFunction, with_python_columns
from tremorlake.operators.skew import salted_join
from tremorlake.storage.scratch import Scratch, materialize

WINDOW_WORDS = 10
# In each task, the automaton uses about 60 bytes of memory per byte of anchor text.
MAX_AUTOMATON_BYTES = 5_000_000
# This many bytes of window text in the lookup table use as much memory as one byte of anchor text.
_WINDOW_BYTES_PER_BYTE = 12

# Words consist of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTE_NORMALISATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN_SCHEMA = "struct<first_word bigint, n_words bigint, start bigint, end bigint>"

# Item ids by window, and window shapes by anchor. A shape is (words after the anchor, total words).
_Patterns = tuple[dict[bytes, list], dict[bytes, frozenset[tuple[int, int]]]]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate documents with their overlap with `benchmark` (`item_id`, plus `item_texts` such as question and answer).

    Both sides are tokenised into words, with A-Z lowercased. A window is `window_words` consecutive
    words of an item's text, or the whole text if it is shorter. A document word matches if it falls
    within an occurrence of a window. The added columns are:

    - `n_words`, `n_hit` and `contaminated`: total words, matched words, and whether any word matched.
    - `item_ids`: the sorted ids of the items with a matching window.
    - `spans`: each run of matched words as `first_word` and `n_words`, and as `start` and `end`
      offsets into the original text (zero-based code points, end exclusive).

    Each text is scanned once in full, and documents are not shuffled. The benchmark's size is estimated
    before broadcasting: above `automaton_bytes` (about 500,000 words by default), it is split across
    as many passes as needed. Earlier passes store only their matches, which the final pass joins in.

    Null and empty texts have no words, on either side. Duplicate items count once, and an item with
    a null id matches words but is not listed. Each document row is evaluated independently. An empty
    benchmark matches nothing. Existing columns named like the added ones are overwritten.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = _build_ngram_windows(benchmark, item_texts, window_words)
    n_passes = max(1, math.ceil(_estimate_pattern_bytes(windows) / automaton_bytes))
    id_type = windows.schema["item_id"].dataType.simpleString()
    match_ddl = f"spans array<{_SPAN_SCHEMA}>, item_ids array<{id_type}>"
    utf8 = F.make_valid_utf8(column(text)).cast("binary")
    no_matches = F.lit(None).cast(f"struct<{match_ddl}>")

    def run_pass(df: DataFrame, pass_index: int, prior: Column) -> DataFrame:
        patterns = _collect_patterns(
            windows.filter(
                F.pmod(F.xxhash64("anchor", "item_id"), n_passes) == pass_index
            )
        )
        make_batch_fn = partial(
            _make_scanner, df.sparkSession.sparkContext.broadcast(patterns)
        )
        return with_python_columns(
            df,
            [utf8, prior.spans, prior.item_ids],
            f"n_words bigint, {match_ddl}",
            make_batch_fn,
        )

    if n_passes == 1:
        docs = run_pass(docs, 0, no_matches)
    else:
        digest_col, prior_col = unique_temp_names(docs.columns, "digest", "earlier")
        docs = docs.withColumn(digest_col, F.unhex(F.sha2(utf8, 256)))
        pass_dfs = (
            run_pass(docs, pass_index, no_matches) for pass_index in range(1, n_passes)
        )
        matches = _aggregate_matches_by_text(docs.sparkSession, pass_dfs, digest_col)
        docs = salted_join(
            docs, matches.toDF(digest_col, prior_col), [digest_col], "left"
        )
        docs = run_pass(docs, 0, F.col(prior_col)).drop(digest_col, prior_col)

    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.n_words
    )
    return docs.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop rows that `find_benchmark_passages` marks as contaminated, preserving the input columns."""
    nested_df = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    return (
        find_benchmark_passages(nested_df, benchmark, **options)
        .filter("not contaminated")
        .select("row.*")
    )


def _build_ngram_windows(
    benchmark: DataFrame, item_texts: Sequence[str], width: int
) -> DataFrame:
    """Return each distinct `window` with its `anchor`, `n_after` (words after the anchor) and `item_id`.

    Windows and anchors are space-joined words encoded as UTF-8.
    """
    anchor_words = (width + 1) // 2
    max_after = width - anchor_words

    def build_windows(words: Column) -> Column:
        def join_words(start: Column, length: int) -> Column:
            return F.array_join(F.slice(words, start + 1, length), " ").cast("binary")

        def build_window(start: Column) -> Column:
            n_after = start % (max_after + 1)
            anchor_start = F.greatest(
                F.least(start + width, F.size(words)) - n_after - anchor_words, F.lit(0)
            )
            return F.struct(
                join_words(start, width),
                join_words(anchor_start, anchor_words),
                n_after,
            )

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
            build_window,
        )

    texts = benchmark.select(
        "item_id", F.explode(F.array(*map(column, item_texts))).alias("text")
    )
    words = F.regexp_extract_all(
        F.translate("text", _UPPER_CASE, _UPPER_CASE.lower()), F.lit(_WORD_PATTERN), 0
    )
    windows = texts.select(F.inline(let(words, build_windows)), "item_id").toDF(
        "window", "anchor", "n_after", "item_id"
    )
    return windows.filter(F.length("window") > 0).distinct()


def _estimate_pattern_bytes(windows: DataFrame) -> float:
    anchors = windows.groupBy("anchor", "item_id").agg(
        F.sum(F.length("window")).alias("window_bytes")
    )
    return (
        anchors.agg(
            F.sum(F.length("anchor") + F.col("window_bytes") / _WINDOW_BYTES_PER_BYTE)
        ).first()[0]
        or 0
    )


def _collect_patterns(windows: DataFrame) -> _Patterns:
    items_by_window = defaultdict(list)
    shapes_by_anchor = defaultdict(frozenset)
    interned_shapes = {}
    for batch in windows.toArrow().to_batches():
        for window, anchor, n_after, item_id in zip(
            *batch.to_pydict().values(), strict=True
        ):
            items_by_window[window].append(item_id)
            shapes = shapes_by_anchor[anchor] | {(n_after, window.count(b" ") + 1)}
            # Intern the shape sets to save memory, since a few distinct sets cover nearly all anchors.
            shapes_by_anchor[anchor] = interned_shapes.setdefault(shapes, shapes)
    return dict(items_by_window), dict(shapes_by_anchor)


def _aggregate_matches_by_text(
    spark: SparkSession, pass_dfs: Iterable[DataFrame], digest_col: str
) -> DataFrame:
    """Return one row per matched text: its digest and a struct of its `spans` and `item_ids` from all passes."""
    match_cols = ["spans", "item_ids"]
    with Scratch(spark) as scratch:
        match_dfs = [
            scratch.keep(
                df.filter("size(spans) > 0").select(digest_col, *match_cols).distinct()
            )
            for df in pass_dfs
        ]
        all_matches = F.struct(
            *(F.flatten(F.collect_list(name)).alias(name) for name in match_cols)
        )
        return materialize(
            reduce(DataFrame.union, match_dfs)
            .groupBy(digest_col)
            .agg(all_matches.alias("hits"))
        )


def _make_scanner(shared: Broadcast[_Patterns]) -> BatchFunction:
    items_by_window, shapes_by_anchor = shared.value
    automaton = ahocorasick.Automaton()
    for anchor, shapes in shapes_by_anchor.items():
        automaton.add_word(f" {anchor.decode('latin-1')} ", shapes)
    automaton.make_automaton()
    scan_text = partial(_scan_text, automaton, items_by_window)

    def scan_batch(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> Sequence:
        rows = zip(
            texts.to_pylist(), spans.to_pylist(), item_ids.to_pylist(), strict=True
        )
        results = (
            scan_text(text or b"", prior_spans or [], set(ids or ()))
            for text, prior_spans, ids in rows
        )
        return list(zip(*results, strict=True))

    return scan_batch


def _scan_text(
    automaton: ahocorasick.Automaton,
    items_of: dict[bytes, list],
    text: bytes,
    spans: list[dict],
    item_ids: set,
) -> tuple[int, list, list]:
    """Scan one text and merge its matches with the `spans` and `item_ids` from earlier passes."""
    normalised = text.translate(_BYTE_NORMALISATION_TABLE)
    words = normalised.split()
    search_text = b" %s " % b" ".join(words)
    ranges = [
        (span["first_word"], span["first_word"] + span["n_words"]) for span in spans
    ]
    words_seen = offset = 0
    for anchor_end, shapes in (
        automaton.iter(search_text.decode("latin-1")) if len(automaton) else ()
    ):
        words_seen = words_seen + search_text.count(b" ", offset, anchor_end)
        offset = anchor_end
        for n_after, length in shapes:
            start = words_seen + n_after - length
            stop = words_seen + n_after
            if (
                start >= 0
                and stop <= len(words)
                and (matched_ids := items_of.get(b" ".join(words[start:stop])))
            ):
                ranges.append((start, stop))
                item_ids.update(matched_ids)
    return (
        len(words),
        (
            _merge_and_locate_spans(text, normalised, len(words), np.array(ranges))
            if ranges
            else []
        ),
        sorted(item_ids - {None}),
    )


def _merge_and_locate_spans(
    text: bytes, normalised: bytes, n_words: int, ranges: np.ndarray
) -> list[tuple]:
    """Merge overlapping or adjacent word ranges and map them to code point offsets in the original text."""
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=n_words + 1) for bounds in ranges.T
    )
    starts, stops = _find_true_runs(np.cumsum(start_counts - stop_counts) > 0)
    # Normalisation preserves byte offsets, so dropping UTF-8 continuation bytes gives code point offsets.
    characters = np.frombuffer(normalised, np.uint8)[
        np.frombuffer(text, np.uint8) >> 6 != 0b10
    ]
    char_starts, char_ends = _find_true_runs(characters != ord(" "))
    return list(
        map(
            tuple,
            np.column_stack(
                [starts, stops - starts, char_starts[starts], char_ends[stops - 1]]
            ).tolist(),
        )
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
