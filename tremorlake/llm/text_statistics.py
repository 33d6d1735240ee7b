"""Document-level text counts and ratios, computed with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions.binding import let

REPEAT_WINDOW = 5
_WHITE_SPACE = " \t\n\v\f\r"
# These patterns expect exactly one space before and after each word. A regex over the whole text runs
# as compiled code, several times faster than a lambda that Spark interprets for each word.
_WINDOW_PATTERN = f" (?=({' '.join(['[^ ]+'] * REPEAT_WINDOW)}) )[^ ]+"
_CONSECUTIVE_REPEAT_PATTERN = r" ([^ ]+)(?= \1 )"

# Ratio features available to quality rules, as (numerator, denominator) count columns.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or blank text.

    Words are split on ASCII whitespace, and characters are counted as code points.

    - `n_words`, `word_chars`: words and the characters in them.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_capitals`, `n_non_letters`: uppercase and non-letter characters within words.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated 5-gram, including its first occurrence.
    - `n_echo_words`: words equal to the previous word.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE)) != ""
    )

    def build_inputs(normalised: Column) -> Column:
        return F.struct(
            normalised.alias("spaced"),
            (
                F.octet_length(normalised)
                - F.octet_length(F.replace(normalised, F.lit(" ")))
            ).alias("n_spaces"),
            F.regexp_replace(normalised, "[ a-z]+", "").alias("unusual"),
            lines.alias("lines"),
        )

    def build_counts(inputs: Column) -> Column:
        counts = {
            "n_words": inputs.n_spaces - 1,
            "word_chars": F.length(inputs.spaced) - inputs.n_spaces,
            "n_symbols": _count_matching_chars(inputs.unusual, "#*$%&|<>"),
            "n_dup_lines": F.size(inputs.lines)
            - F.size(F.array_distinct(inputs.lines)),
            "n_repeat_words": let(
                F.regexp_extract_all(inputs.spaced, F.lit(_WINDOW_PATTERN)),
                _count_words_in_repeats,
            ),
            "n_lines": F.size(inputs.lines),
            "n_capitals": _count_matching_chars(inputs.unusual, r"\p{Lu}"),
            "n_non_letters": F.length(inputs.unusual)
            - _count_matching_chars(inputs.unusual, r"\p{L}\p{M}"),
            "n_echo_words": F.regexp_count(
                inputs.spaced, F.lit(_CONSECUTIVE_REPEAT_PATTERN)
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return let(
        let(F.regexp_replace(padded, r"\s(?:\s+|(?<! ))", " "), build_inputs),
        build_counts,
    )


def features() -> dict[str, Column]:
    """Return rule-learning features from the `compute_text_counts` columns. A zero denominator gives a ratio of 0."""
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in _RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words").cast("double")}


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words in repeated windows. Sorting makes duplicates adjacent, so any n-word text costs O(n log n)."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(entries, i - 1).window) | (
                entry.window == F.get(entries, i + 1).window
            )

        return F.sort_array(F.filter(entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
