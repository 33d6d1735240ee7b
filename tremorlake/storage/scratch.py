"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and has a
known size, which Spark uses to decide whether to broadcast it in a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tremorlake.storage.files import HadoopFileSystem, generate_unique_name

_current_scratch: ContextVar[Scratch | None] = ContextVar("owner", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; a local session without one gets a folder until Python exits."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/tremorlake/{prefix}-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back so it can be reused without recomputation.

    The files are scoped to the innermost `owning_results` block. Without one, they remain in a `result-*` directory.
    """
    scratch = _current_scratch.get()
    return (
        scratch.keep(df)
        if scratch
        else _write_and_read_back(
            df.sparkSession, df, new_scratch_path(df.sparkSession, "result")
        )
    )


@contextmanager
def owning_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all results that `materialize` wrote inside the block."""
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


class Scratch:
    """A private scratch directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._folder = (
            f"{parent}/scratch-{generate_unique_name()}"
            if parent
            else new_scratch_path(spark, "scratch")
        )

    def new_path(self) -> str:
        return f"{self._folder}/{generate_unique_name()}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to this scratch directory and read it back."""
        return _write_and_read_back(self.spark, df, self.new_path())

    def discard(self) -> None:
        fs = HadoopFileSystem(self.spark, self._folder)
        fs.hadoop.delete(fs.path(self._folder), True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def _write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tremorlake-", ignore_cleanup_errors=True)
