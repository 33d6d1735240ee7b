"""Named queries that run the text operators on a corpus directory with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.corpus import read_table
from tremorlake.llm.decontamination import find_benchmark_passages
from tremorlake.llm.minhash import SimilarityConfig
from tremorlake.llm.mixing import mix_sources, plan_mixture
from tremorlake.llm.near_duplicates import cluster_near_duplicates
from tremorlake.llm.quality import fit_quality_rules, evaluate_quality
from tremorlake.llm.sharding import assign_shards, write_shards
from tremorlake.llm.token_counts import count_tokens
from tremorlake.llm.url_filter import evaluate_urls, find_suspect_domains
from tremorlake.storage.scratch import materialize, new_scratch_path

N_SHARDS = 64
TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
URL_RULES = """
    select * from values
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
    as rules(verdict, host, path)
"""


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Write the documents as shards and return a DataFrame that reads them back."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), n_shards)
    return write_shards(sharded_df, new_scratch_path(spark, "shards"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the URL rules, falling back to a blocklist of the corpus's suspect domains."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    evaluated_df = evaluate_urls(
        pages, spark.sql(URL_RULES), materialize(find_suspect_domains(pages))
    )
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "listed_domain"
    )


def mix_documents(
    spark: SparkSession, data_dir: str, exponent: float = 0.5
) -> DataFrame:
    """Return a shuffled, corpus-sized mixture that weights each source by its size raised to `exponent`."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, plan_mixture(docs, exponent=exponent))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = evaluate_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts, matching spans and a digest of the matched item ids."""
    hits = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% similarity on three-word shingles and flag which documents are kept."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens and flag documents over the context limit. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
