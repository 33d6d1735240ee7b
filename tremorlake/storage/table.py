"""A Parquet table with atomic commits.

Spark cannot update plain Parquet in place, and an interrupted overwrite corrupts the table. Each
commit therefore writes new data folders, followed by a small snapshot file listing the active ones:

    data/write=<unique>/<partition>=<value>/part-*.parquet
    snapshots/0000000007.json

Files are never overwritten or deleted, so a job that fails before writing its snapshot leaves the
table unchanged. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.operators.shaping import (
    conform_to_schema,
    create_empty_df,
    require_not_null,
)
from tremorlake.operators.skew import salted_join, split_by_keys
from tremorlake.storage.files import HadoopFileSystem, generate_unique_name
from tremorlake.storage.folders import cluster_by, read_folders, write_partitioned

CommitMetadata = Mapping[str, Any]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotFoundError(LookupError):
    """The table has never been written, or none of its drafts has been published."""


class Partitioning(NamedTuple):
    """A derived partition column with bounded cardinality, such as the event month or a hash bucket."""

    name: str
    value: Column


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Snapshot 0 represents a table that does not exist yet."""

    number: int = 0
    last_published: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    dropped_columns: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A snapshot-versioned Parquet table stored at `path`.

    Writes reject nulls in the `required` columns. With `drafts`, commits are not visible to `read`
    until `publish` is called (write-audit-publish). Commit metadata, such as job progress, is stored
    in `Snapshot.notes` atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        required: Sequence[str] = (),
        drafts: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self.required = required
        self.drafts = drafts
        self._files = HadoopFileSystem(spark, path)
        self._last_scan: tuple[tuple, DataFrame] | None = None

    def head(self) -> Snapshot:
        """Return the latest snapshot, published or not."""
        file_names = self._files.names_in(f"{self.path}/snapshots")
        return self.snapshot(
            int(file_names[-1].removesuffix(".json")) if file_names else 0
        )

    def snapshot(self, version: int) -> Snapshot:
        return (
            Snapshot(**json.loads(self._files.read_text(self._snapshot_file(version))))
            if version
            else Snapshot()
        )

    def exists(self) -> bool:
        return self.head().number > 0

    def read(self) -> DataFrame:
        """Read the latest published snapshot."""
        return self.rows(self.published())

    def read_head(self) -> DataFrame:
        """Read the latest snapshot, published or not."""
        return self.rows(self.head())

    def published(self) -> Snapshot:
        return self.snapshot(self.head().last_published)

    def rows(
        self, snapshot: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally limited to the given partitions."""
        df = self.scan(snapshot, partitions)
        return df.drop(self.partitioning.name) if self.partitioning else df

    def scan(
        self, snapshot: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot like `rows`, but keep the partition column to allow partition pruning."""
        if not snapshot.number:
            raise TableNotFoundError(f"there is no table to read at {self.path}")
        if partitions is not None:
            snapshot = replace(
                snapshot,
                folders=[
                    f
                    for f in snapshot.folders
                    if _parse_partition_value(f) in partitions
                ],
            )
        cache_key = (snapshot.schema, snapshot.folders)
        if not self._last_scan or self._last_scan[0] != cache_key:
            self._last_scan = cache_key, self._open(snapshot)
        return self._last_scan[1]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`, deriving them if it has no partition column."""
        if not self.partitioning:
            return set() if df.isEmpty() else {""}
        name, expr = self.partitioning
        value = F.coalesce(
            (F.col(name) if name in df.columns else expr).cast("string"),
            F.lit(_NULL_PARTITION),
        )
        return {row[0] for row in df.select(value).distinct().collect()}

    def partitions(self, snapshot: Snapshot) -> set[str]:
        return set(map(_parse_partition_value, snapshot.folders))

    def partitions_changed(self, before: Snapshot, after: Snapshot) -> set[str]:
        return {
            _parse_partition_value(folder)
            for folder in set(before.folders) ^ set(after.folders)
        }

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest or published snapshot, for a retention job to expire."""
        write_dirs = self._files.names_in(f"{self.path}/data")
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        unreferenced = (
            all_folders - set(self.head().folders) - set(self.published().folders)
        )
        return [f"{self.path}/data/{folder}" for folder in sorted(unreferenced)]

    def cluster(self, scanned_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        """Union the inputs for a `clustered` write, shuffling rows of `scanned_df` only where fragmented."""
        if not self.partitioning:
            return reduce(DataFrame.unionByName, other_dfs, scanned_df)
        partition_col = self.partitioning.name
        return cluster_by(
            partition_col, *map(self._with_partition, (scanned_df, *other_dfs))
        ).drop(partition_col)

    def overwrite(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the table contents with `df`. Set `clustered` if its source table has the same partitioning."""
        head = self.head()
        self.swap(
            Snapshot(head.number, head.last_published), (), df, metadata, clustered
        )

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        self.swap(self.head(), (), df, metadata)

    def merge(
        self,
        df: DataFrame,
        replacing: DataFrame,
        metadata: CommitMetadata | None = None,
        within: Collection[str] | None = None,
    ) -> None:
        """Delete existing rows whose key is in `replacing` from any partition, and insert `df`.

        Only partitions with deleted rows are rewritten. If the partitions that can contain those rows
        are known, pass them as `within` to avoid scanning the rest.
        """
        head, affected_partitions = self.head(), set()
        if head.number:
            matched_df = salted_join(
                self.scan(head, within), replacing, replacing.columns, "left_semi"
            )
            affected_partitions = self.partitions_of(matched_df)
        self.merge_into(head, affected_partitions, df, replacing, metadata)

    def merge_into(
        self,
        base: Snapshot,
        partitions: set[str],
        df: DataFrame,
        replacing: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Apply a `merge` when the affected `partitions` of `base` are already known."""
        if partitions:
            affected_df, unaffected_df = split_by_keys(
                self.rows(base, partitions), replacing, replacing.columns
            )
            df = self.cluster(
                unaffected_df,
                salted_join(affected_df, replacing, replacing.columns, "left_anti"),
                df,
            )
        self.swap(base, partitions, df, metadata, clustered=bool(partitions))

    def gather(self, min_folders: int = 16) -> set[str]:
        """Compact each partition with at least `min_folders` folders into one, and return those partitions."""
        head = self.head()
        fragmented = {
            name
            for name, count in Counter(
                map(_parse_partition_value, head.folders)
            ).items()
            if count >= min_folders
        }
        if fragmented:
            self.swap(head, fragmented, self.rows(head, fragmented))
            if head.last_published == head.number:
                self.publish()
        return fragmented

    def swap(
        self,
        base: Snapshot,
        partitions: Collection[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        clustered: bool = False,
    ) -> None:
        """Commit a snapshot on top of `base` that drops `partitions` and adds the rows of `df`."""
        schema = base.schema or df.schema.toNullable().jsonValue()
        if _get_column_types(df.schema) != _get_column_types(
            StructType.fromJson(schema)
        ):
            raise ValueError(
                f"the rows do not have the columns of the table at {self.path}"
            )
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in partitions
        ]
        folders = retained_folders + self._write(df, clustered)
        self._commit(
            replace(
                base,
                schema=schema,
                folders=folders,
                notes={**base.notes, **(metadata or {})},
            )
        )

    def alter(self, schema: StructType) -> None:
        """Evolve the table to `schema`. Added columns are null in existing rows.

        Data files are rewritten only if a column type changes or a dropped column is added back,
        which would otherwise expose its old values.
        """
        head = self.head()
        old_types = _get_column_types(StructType.fromJson(head.schema))
        new_types = _get_column_types(schema)
        if any(
            name in head.dropped_columns or old_types.get(name, dtype) != dtype
            for name, dtype in new_types.items()
        ):
            self.overwrite(
                conform_to_schema(self.rows(head), schema), head.notes, clustered=True
            )
        else:
            dropped_columns = head.dropped_columns + [
                name for name in old_types if name not in new_types
            ]
            self._commit(
                replace(
                    head,
                    schema=schema.toNullable().jsonValue(),
                    dropped_columns=dropped_columns,
                )
            )

    def publish(self, metadata: CommitMetadata | None = None) -> None:
        head = self.head()
        if head.last_published != head.number:
            self._commit(
                replace(head, notes={**head.notes, **(metadata or {})}), publish=True
            )

    def _open(self, snapshot: Snapshot) -> DataFrame:
        empty_df = self._with_partition(
            create_empty_df(self.spark, StructType.fromJson(snapshot.schema))
        )
        if not snapshot.folders:
            return empty_df
        data_dir = f"{self.path}/data"
        folders = [f"{data_dir}/{folder}" for folder in snapshot.folders]
        schema = StructType(list(empty_df.schema)).add("write", "string")
        return read_folders(
            self.spark, folders, schema, "parquet", basePath=data_dir
        ).drop("write")

    def _write(self, df: DataFrame, clustered: bool) -> list[str]:
        write_dir = f"write={generate_unique_name()}"
        df = self._with_partition(require_not_null(df, self.required))
        if self.partitioning:
            write_partitioned(
                df,
                self.partitioning.name,
                f"{self.path}/data/{write_dir}",
                "parquet",
                clustered,
            )
        else:
            df.write.parquet(f"{self.path}/data/{write_dir}")
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partitioning:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._files.names_in(f"{self.path}/data/{write_dir}")
        ]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(*self.partitioning) if self.partitioning else df

    def _commit(self, snapshot: Snapshot, publish: bool = False) -> None:
        """Write `snapshot` as the next version. Raise FileExistsError if a concurrent writer committed first."""
        version = snapshot.number + 1
        published_version = (
            version if publish or not self.drafts else snapshot.last_published
        )
        snapshot_json = json.dumps(
            asdict(replace(snapshot, number=version, last_published=published_version))
        )
        self._files.create_text(self._snapshot_file(version), snapshot_json)

    def _snapshot_file(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
