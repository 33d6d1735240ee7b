"""Corpus fixtures for end-to-end tests of the text queries."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import DataSet, get_data_dir
from tremorlake.llm.corpus import SCHEMAS

# Synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "HTTP://WWW.Example.ORG/es/Á?x=/en/1",
    "http://example.org",
    "http://example.org:80/es/",
    "http://notexample.org/es/",
    "http://org/#http://example.org/es/",
    "http://casino.example.com/fr/",
    "http://casino.example.com/FR/",
    "http://ads.www.my-ads.example.net?/de/",
    "http://roads.example.ads/",
]


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """Provide 1,000 documents with their labels, benchmark and pages, with edge-case rows added to each table."""
    tables = {
        name: pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    tables["documents"] += [
        (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    tables["labels"] += [(-1, None, None), (-999, 0, 0)]
    tables["benchmark"] += [
        (100, None),
        (101, "?!"),
        (102, "Two-Words"),
        (102, "Two-Words"),
        (99, "two words"),
    ]
    tables["pages"] += [(-1 - i, url, None) for i, url in enumerate(EDGE_CASE_URLS)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), tables)
