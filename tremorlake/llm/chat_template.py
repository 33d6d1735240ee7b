"""Format conversations with a chat template and a loss mask, and parse them back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.columns import with_python_columns
from tremorlake.llm.reply_trees import select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Every special token starts with '<|'. Escaping adds one backslash to any already between '<' and '|'.
_TO_ESCAPE = r"<(?=\\*\|)"
_ESCAPED = r"<\\(?=\\*\|)"
_BRANCH_COLUMNS = ["conv_id", "leaf_id", "branch_rank", "branch_score"]


def format_reply_trees(
    messages: DataFrame,
    branches_per_tree: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch returned by `select_best_branches` as one conversation row.

    The columns are `conv_id`, `leaf_id`, `branch_rank`, `branch_score`, `formatted` and `loss_spans`.
    A turn is `<|im_start|>role\\ntext<|im_end|>\\n`. Text is escaped and roles are percent-encoded to
    prevent turn injection. `loss_spans` lists the (`start`, `end`) offsets of each escaped message
    from `trained_roles`, in order. Offsets are zero-based, end-exclusive and measured in code points.

    Null roles and text become empty strings, and text is never truncated. Ties, duplicate rows,
    extra columns and empty inputs are handled as in `select_best_branches`.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")
    )
    turns = select_best_branches(messages, branches_per_tree).withColumn(
        "text", escape(F.coalesce("text", F.lit("")))
    )
    turns = turns.withColumn("written", F.concat(header, "text", F.lit(TURN_END)))

    branch_window = Window.partitionBy("parcel", "conv_id", "leaf_id").orderBy(
        "position"
    )
    cumulative_window = branch_window.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn(
        "end", F.sum(F.length("written")).over(cumulative_window) - len(TURN_END)
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    branches = turns.groupBy("parcel", *_BRANCH_COLUMNS).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "written"))).written, ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
        ).alias("loss_spans"),
    )
    return branches.drop("parcel")


def escape(text: Column) -> Column:
    """Escape special tokens in `text`. `unescape` restores the original exactly."""
    return F.regexp_replace(text, _TO_ESCAPE, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(F.substring_index(raw_turn, TURN_END, 1), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_START)), lambda _, index: index > 0),
        parse_turn,
    )


def with_loss_text(conversations: DataFrame) -> DataFrame:
    """Add `loss_text`, the `loss_spans` substrings of `formatted`, unescaped and concatenated without a separator."""

    # Slice in Python: Spark scans from the start for each substring, which is quadratic in a long conversation.
    def extract_spans(formatted: pa.Array, loss_spans: pa.Array) -> Sequence:
        rows = zip(formatted.to_pylist(), loss_spans.to_pylist(), strict=True)
        return [
            [
                [text[span["start"] : span["end"]] for span in spans]
                for text, spans in rows
            ]
        ]

    inputs = [F.make_valid_utf8("formatted"), F.col("loss_spans")]
    extracted = with_python_columns(
        conversations, inputs, "loss_text array<string>", lambda: extract_spans
    )
    return extracted.withColumn(
        "loss_text", F.array_join(F.transform("loss_text", unescape), "")
    )
