"""Schemas and reader for a corpus: a directory with one Parquet table per input of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`. The schema is not enforced, so extra columns may be present."""
    if name not in SCHEMAS:
        raise ValueError(f"a corpus has no table {name!r}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
