"""Test that table writes are atomic and that the library deletes only its own scratch folders."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    LARGE_TITLE_BYTES,
    NO_BROADCAST_CONF,
    make_large_events,
    make_df,
    measure_shuffle_bytes,
    stopping_at,
    collect_tuples,
)
from tremorlake.session import defaults
from tremorlake.storage.files import HadoopFileSystem
from tremorlake.storage.scratch import Scratch, materialize, owning_results
from tremorlake.storage.table import TableNotFoundError, Partitioning, Table


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "id string, n int")


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        f"{tmp_path}/odd, name",
        Partitioning("tens", F.floor(F.col("n") / 10)),
        required=["id"],
    )


def test_merge_rewrites_only_partitions_with_deleted_rows(table, rows):
    table.overwrite(
        rows(("a", 1), ("b", 11), ("b", 12), ("c", 13), ("d", None), ("e", 31))
    )
    before = table.head()
    table.merge(rows(("b", 2)), replacing=rows(("b", 0), ("d", 0)).select("id"))

    assert collect_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 13), ("e", 31)]
    assert sorted(
        folder.rpartition("=")[2]
        for folder in set(before.folders) & set(table.head().folders)
    ) == ["0", "3"]
    assert table.rows(before).count() == 6
    assert len(table.unused_folders()) == 2


def test_merge_does_not_shuffle_unchanged_rows_in_large_partition(spark, table):
    schema = "id string, n int, title string"
    existing = [
        (row["id"], 1, row["properties_title"]) for row in make_large_events(2500)
    ]
    table.overwrite(make_df(spark, existing, schema))
    upserts = [("id0", 1, "revised"), ("id1", 11, "moved"), ("new", 1, "added")]
    delta = make_df(spark, upserts, schema)
    with defaults(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: table.merge(delta, replacing=delta.select("id"))
        )
    assert sorted(collect_tuples(table.read())) == sorted(upserts + existing[2:])
    assert 0 < shuffle_bytes < len(existing) * LARGE_TITLE_BYTES / 2


def test_small_appends_rewrite_nothing_until_compaction(table, rows):
    table.append(rows(("other", 10)))
    for n in range(3):
        table.append(rows(("a", n)))
    assert len(table.head().folders) == 4 and not table.unused_folders()
    assert table.gather(min_folders=2) == {"0"}
    assert collect_tuples(table.read()) == [("a", 0), ("a", 1), ("a", 2), ("other", 10)]
    assert (
        len(table.head().folders) == 2
        and table.head().folders[0] == table.snapshot(1).folders[0]
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table, rows):
    def write_and_get_codecs():
        table.overwrite(rows(("a", 1)))
        return [file.split(".")[-2] for file in table.read().inputFiles()]

    assert write_and_get_codecs() == ["zstd"]
    with defaults(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == ["snappy"]


def test_failed_or_interrupted_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException, match="required column id"):
        table.overwrite(rows(("b", 2), (None, 3)))
    with stopping_at(HadoopFileSystem, "move"):
        table.overwrite(rows(("c", 4)))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows(("d", 5)).withColumn("extra", F.lit(0)))
    assert collect_tuples(table.read()) == [("a", 1)]


def test_rejects_commit_based_on_stale_snapshot(table, rows):
    stale_snapshot = table.head()
    table.append(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        table.swap(stale_snapshot, (), rows(("b", 2)))


def test_drafts_are_hidden_until_they_are_published(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), drafts=True)
    table.append(rows(("a", 1)))
    with pytest.raises(TableNotFoundError):
        table.read()
    table.publish()
    table.overwrite(rows())
    assert collect_tuples(table.read()) == [("a", 1)] and table.read_head().isEmpty()


def test_dropped_column_is_null_when_added_again(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.append(rows(("1", 1)))
    folders = table.head().folders

    table.alter(StructType.fromDDL("id string, extra double"))
    assert (
        collect_tuples(table.read()) == [("1", None)]
        and table.head().folders == folders
    )
    table.alter(StructType.fromDDL("id string, n int"))
    assert collect_tuples(table.read()) == [("1", None)]
    table.alter(StructType.fromDDL("id bigint"))
    assert collect_tuples(table.read()) == [(1,)]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(("a", 1))).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))
        for file in files
    )


def test_scratch_deletes_only_its_own_folder(spark, tmp_path, rows):
    (tmp_path / "theirs").touch()
    with Scratch(spark, parent=str(tmp_path)) as scratch:
        assert Path(
            urlparse(scratch.keep(rows(("a", 1))).inputFiles()[0]).path
        ).is_relative_to(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_materialized_results_are_deleted_when_owning_context_exits(spark, rows):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with owning_results(spark):
        outer_path = get_file_path(materialize(rows(("a", 1))))
        with owning_results(spark):
            inner_path = get_file_path(materialize(rows(("b", 2))))
        assert outer_path.exists() and not inner_path.exists()
    assert not outer_path.exists()
