"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir`
is the corpus directory containing the labels and the benchmark. Every stage except the last preserves
the columns of `docs`. The underlying operators define how nulls, duplicates and empty tables are handled.

    spark-submit corpus_pipeline.py CORPUS_FOLDER SHARDS_FOLDER
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.corpus import read_table
from tremorlake.llm.decontamination import drop_contaminated
from tremorlake.llm.minhash import SimilarityConfig
from tremorlake.llm.mixing import mix_sources, plan_mixture
from tremorlake.llm.near_duplicates import drop_near_duplicates
from tremorlake.llm.quality import drop_low_quality_documents, fit_quality_rules
from tremorlake.llm.queries import N_SHARDS
from tremorlake.llm.sharding import assign_shards, write_shards
from tremorlake.session import get_spark_session
from tremorlake.storage.files import HadoopFileSystem
from tremorlake.storage.scratch import Scratch, new_scratch_path, owning_results

log = logging.getLogger("corpus_pipeline")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the rules fitted on the labels, including null and empty texts."""
    return drop_low_quality_documents(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source (including null) by the square root of its size."""
    packed_df = docs.select(F.struct("*").alias("row"), "source", "doc_id", "text")
    return mix_sources(packed_df, plan_mixture(docs)).select("row.*")


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write rows to shards by id, preserving the shuffled order within each file. Adds or replaces `shard`."""
    return write_shards(
        assign_shards(docs, N_SHARDS), output or new_scratch_path(spark, "shards")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the shards, read back from the new `output` directory.

    Intermediate results are materialized as Parquet in the shared checkpoint directory, so losing an
    executor only recomputes work from one stage. They are deleted at the end. If `output` is not set,
    the shards stay in the checkpoint directory. If `output` already exists, FileExistsError is raised
    before any work starts. Row counts are logged after each intermediate stage.
    """
    if output and HadoopFileSystem(spark, output).exists(output):
        raise FileExistsError(output)
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in intermediate_stages:
            with owning_results(spark):
                docs = scratch.keep(stage(spark, docs, sf_dir))
            if log.isEnabledFor(logging.INFO):
                log.info("%s leaves %d rows", name, docs.count())
        return final_stage(spark, docs, sf_dir, output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a corpus into training shards."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents, the labels and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    logging.basicConfig()
    log.setLevel(logging.INFO)
    run(get_spark_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
