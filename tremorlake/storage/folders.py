"""Read and write data spread over many directories with heavily skewed sizes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.session import defaults
from tremorlake.storage.files import get_hadoop_conf

# On the local file system, Hadoop writes a checksum sidecar for every file, which accounts for much of
# the cost of writing many small files. Other file systems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Event rows are mostly URLs and other text, which zstd compresses far better than Spark's default codec.
# It also handles repeated values, so dictionary encoding, which overflows on most of these columns, is not worth the cost.
COMPACT_PARQUET = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.enable.dictionary": "false",
}
# Each write task sorts its rows by the partition column. Rows are about eight times larger in memory
# than in Parquet, so a default-sized split would spill.
_WRITE_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}
# Below this row count, the overhead of opening a file dominates.
_MIN_FILE_ROWS = 2000


def cluster_by(
    partition_col: str, scanned_df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Union the inputs and distribute them for a `clustered` write by `partition_col` with minimal shuffling.

    Rows of `scanned_df` skip the shuffle if the tasks containing their key average enough rows of
    that key to fill a file. The remaining rows are rebalanced together with `other_dfs`.
    `scanned_df` is evaluated more than once, so it should be a file scan with no shuffle.
    """
    key_hash = F.xxhash64(partition_col)
    by_key_and_task = scanned_df.select(
        key_hash.alias("value"), F.spark_partition_id().alias("task")
    ).groupBy("value", "task")
    avg_rows_per_task = (
        by_key_and_task.count().groupBy("value").agg(F.avg("count").alias("n_rows"))
    )
    with defaults(scanned_df.sparkSession, _WRITE_TASK_CONF):
        dense_hashes = [
            row.value
            for row in avg_rows_per_task.filter(
                F.col("n_rows") >= _MIN_FILE_ROWS
            ).collect()
        ]
    is_dense = key_hash.isin(dense_hashes)
    shuffle_df = reduce(DataFrame.unionByName, other_dfs, scanned_df.filter(~is_dense))
    return shuffle_df.hint("rebalance", partition_col).unionByName(
        scanned_df.filter(is_dense)
    )


def write_partitioned(
    df: DataFrame,
    partition_col: str,
    path: str,
    file_format: str,
    clustered: bool = False,
    **options: str,
) -> None:
    """Write `df` to the new directory `path`, partitioned by `partition_col`.

    Rebalancing writes one file per small partition and splits skewed ones across tasks. Set `clustered`
    to skip it if the rows were read from a source with the same partitioning or come from `cluster_by`.
    """
    if not clustered:
        df = df.hint("rebalance", partition_col)
    spark = df.sparkSession
    if not get_hadoop_conf(spark).get("fs.file.impl"):
        options |= _NO_CHECKSUM_OPTIONS
    # Data size understates the cost of opening files, so stop AQE from coalescing small writes into too few tasks.
    parallelism_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with defaults(spark, parallelism_conf | _WRITE_TASK_CONF | COMPACT_PARQUET):
        df.write.partitionBy(partition_col).save(path, file_format, **options)


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read all `paths` in a single scan, listing files with one task per core instead of one per directory."""
    n_cores = spark.sparkContext.defaultParallelism
    with defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    ):
        return spark.read.load(list(paths), file_format, schema, **options)
