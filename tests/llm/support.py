"""Synthetic texts, corpora and helpers for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from html import unescape
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    DataSet,
    make_arrow_table,
    make_df,
    get_query_plan,
    collect_rows,
)
from tremorlake.functions.names import column
from tremorlake.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two\x0bwords",
    "É é\u00a0é\u2003é 🌋 e\u0301 İ \x00 \x1c",
    "#1 *a* $5 100% a&b a|b <i>",
    "same line\nsame line\n\n \nsame line\r\nsame line ",
    "a a a a a a",
    "a b c d e x a b c d e f y b c d e f",
    "x" * 50_000,
]


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate lines of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


def extract_article_text(html: str) -> str:
    """Return the text of a page's article element, assuming that every tag is a line boundary."""
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return "\n".join(
        " ".join(unescape(block).split()) for block in blocks if block.strip()
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def write_corpus(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, list[tuple]]
) -> DataSet:
    """Write a corpus as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return DataSet(spark, str(output_dir), SCHEMAS)


def add_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add the given columns, plus others whose names collide with internal columns or contain special characters."""
    return df.withColumns(
        {name: F.lit("theirs") for name in (*col_names, *_PASSTHROUGH_COLUMNS)}
    )


def assert_passthrough_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "theirs" for row in rows for name in _PASSTHROUGH_COLUMNS
    )


def collect_column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return [
        row[name]
        for row in sorted(
            collect_rows(df.select(order_by, column(name))),
            key=lambda row: row[order_by],
        )
    ]


def is_jvm_only_plan(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow|ExistingRDD", get_query_plan(df))


_PASSTHROUGH_COLUMNS = [
    "_packed",
    "_KEY",
    "_keys",
    "_slot",
    "_salt",
    "_wanted",
    "_flags",
    "_folder",
    "row",
    "node",
    "a.b `c`",
]
