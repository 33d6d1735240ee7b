"""Landing zone for newline-delimited JSON, with one path per date window."""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators.shaping import create_empty_df
from tremorlake.operators.skew import get_max_row_per_key, join_on
from tremorlake.schema import BIGINT, BOOLEAN, TIMESTAMP_NTZ, STRING, build_schema
from tremorlake.storage.files import HadoopFileSystem, generate_unique_name
from tremorlake.storage.folders import read_folders, write_partitioned
from tremorlake.storage.scratch import Scratch
from tremorlake.storage.table import Snapshot, Table

LISTING_SCHEMA = build_schema(
    {
        "file_id": BIGINT,
        "path": STRING,
        "landed_at": TIMESTAMP_NTZ,
        "has_lines": BOOLEAN,
    }
)
LINE_SCHEMA = build_schema({"file_id": BIGINT, "line": STRING})
_PARALLEL_MOVES = 16
# Gzip is not splittable, so write large windows as many small part files.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "20000"}
# These paths need no URL encoding, so the feed path can be extracted from a part file's URI.
_PATH_PATTERN = r"feed(?:/(?!feed\b)[A-Za-z0-9][A-Za-z0-9_.-]*)+"


class FeedSource(Protocol):
    """Interface for listing and reading feed files."""

    def files(self) -> DataFrame:
        """Return the `file_id`, `path` and `landed_at` of each file."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Read each `line` and its `file_id` for a subset of `files()`."""


class LandingZone:
    """Landed files under `root`, with a listing table that tracks which are complete.

    A window can be too large for one task to write, so each feed file is a directory of part files,
    `<root>/<path>/part-*`, readable by any JSON reader. It only ever contains one complete version.

    A run stages its windows under `incoming/`, commits them to the listing atomically, then moves them
    to their final paths. If it fails before the commit, nothing has landed; if it fails afterwards, the
    next access to the zone completes the moves. Superseded versions are kept under `replaced/`.

    `inherited` lists the paths already landed and loaded by a previous loader.
    """

    def __init__(
        self, spark: SparkSession, root: str, inherited: DataFrame | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.listing = Table(spark, f"{self.root}/listing")
        self._inherited = inherited
        self._files = HadoopFileSystem(spark, root)

    def files(self) -> DataFrame:
        """Return the latest delivery for each landed path."""
        return get_max_row_per_key(self._deliveries(), ["path"], ["file_id"])

    def unused_folders(self) -> list[str]:
        """List superseded versions and directories orphaned by interrupted runs, for a retention job to expire."""
        self._settled_listing()
        parents = (f"{self.root}/incoming", f"{self.root}/replaced")
        stale_dirs = [
            f"{parent}/{run}"
            for parent in parents
            for run in self._files.names_in(parent)
        ]
        return stale_dirs + self.listing.unused_folders()

    def lines(self, files: DataFrame) -> DataFrame:
        """Read each `line` with its `file_id` and `path` for a subset of `files()`."""
        files = files.filter("has_lines").select("file_id", "path").toArrow()
        if not files.num_rows:
            return create_empty_df(self.spark, LINE_SCHEMA).withColumn(
                "path", F.lit("")
            )
        parts = read_folders(
            self.spark,
            [f"{self.root}/{path}" for path in files["path"]],
            "line string",
            "text",
        )
        path = F.regexp_extract("_metadata.file_path", f"/({_PATH_PATTERN})/[^/]*$", 1)
        return join_on(
            parts.withColumn("path", path), self.spark.createDataFrame(files), ["path"]
        )

    def pending(self, df: DataFrame, replace: bool = False) -> DataFrame:
        """Return rows whose `path` has not landed yet, or all rows if `replace` is set."""
        if replace:
            return df
        if self._inherited is not None:
            df = filter_unlisted(df, self._inherited)
        return filter_unlisted(df, self._deliveries())

    def land(self, files: DataFrame, lines: DataFrame, compress: bool = False) -> None:
        """Land `files` (path, landed_at), one per date window, with their `lines` (path, line).

        If `compress` is set, part files are gzipped; readers infer the codec from the file extension.
        """
        planned_files = files.select("path", "landed_at").toArrow()
        if not (paths := planned_files["path"].to_pylist()):
            return
        if invalid_paths := [
            path for path in paths if not re.fullmatch(_PATH_PATTERN, path)
        ]:
            raise ValueError(f"{invalid_paths[0]!r} is not a plain path below feed/")
        snapshot = self._settled_listing()
        scratch = Scratch(self.spark, parent=f"{self.root}/incoming")
        staging_dir = scratch.new_path()
        options = _GZIP_WRITE_OPTIONS if compress else {}
        write_partitioned(
            lines.select(F.md5("path").alias("slot"), "line"),
            "slot",
            staging_dir,
            "text",
            **options,
        )

        staged_partitions = set(self._files.names_in(staging_dir))
        has_lines = [_slot(path) in staged_partitions for path in paths]
        self._list(
            snapshot,
            planned_files.append_column("has_lines", [has_lines]),
            staging_dir.removeprefix(f"{self.root}/"),
        )
        self._put_in_place(staging_dir, zip(paths, has_lines, strict=True))
        scratch.discard()

    def deliver_again(self, windows: DataFrame) -> None:
        """Requeue any already landed `windows` (path, landed_at) for loading without rewriting their data."""
        landed_windows = join_on(
            windows.select("path", "landed_at"),
            self.files().select("path", "has_lines"),
            ["path"],
        )
        if (entries := landed_windows.toArrow()).num_rows:
            self._list(self._settled_listing(), entries)

    def _list(
        self, snapshot: Snapshot, entries: pa.Table, staging_dir: str | None = None
    ) -> None:
        """Commit `entries` to the listing, assigning file IDs in path order, which is also window order."""
        first_id = snapshot.notes.get("last_file_id", 0) + 1
        file_ids = range(first_id, first_id + entries.num_rows)
        entries = pa.table(
            [list(file_ids), *entries.sort_by("path").columns], LISTING_SCHEMA.names
        )
        metadata = {
            "first_file_id": first_id,
            "last_file_id": file_ids[-1],
            "stage": staging_dir,
        }
        self.listing.swap(
            snapshot,
            (),
            self.spark.createDataFrame(entries, LISTING_SCHEMA).coalesce(1),
            metadata,
        )

    def _settled_listing(self) -> Snapshot:
        """Return the latest listing snapshot after completing any pending moves from the last run."""
        snapshot = self.listing.head()
        staging_dir = (
            snapshot.notes.get("stage") and f"{self.root}/{snapshot.notes['stage']}"
        )
        if (
            staging_dir
            and self._files.exists(staging_dir)
            and not self._files.exists(f"{staging_dir}/_settled")
        ):
            last_run_files = self.listing.rows(snapshot).filter(
                F.col("file_id") >= snapshot.notes["first_file_id"]
            )
            self._put_in_place(
                staging_dir, last_run_files.select("path", "has_lines").collect()
            )
            self._files.create_text(f"{staging_dir}/_settled", "")
        return snapshot

    def _put_in_place(
        self, staging_dir: str, windows: Iterable[tuple[str, bool]]
    ) -> None:
        """Move staged windows to their final paths, creating empty directories for empty windows. Idempotent."""
        staged_partitions = set(self._files.names_in(staging_dir))
        archive_dir = f"{self.root}/replaced/{generate_unique_name()}"

        def move_window(window: tuple[str, bool]) -> None:
            path, has_lines = window
            target = f"{self.root}/{path}"
            if has_lines and _slot(path) not in staged_partitions:
                return
            if self._files.exists(target):
                self._files.move(target, f"{archive_dir}/{path}")
            if has_lines:
                self._files.move(f"{staging_dir}/{_slot(path)}", target)
            else:
                self._files.make_folder(target)

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_window, windows))

    def _deliveries(self) -> DataFrame:
        snapshot = self._settled_listing()
        return (
            self.listing.rows(snapshot)
            if snapshot.number
            else create_empty_df(self.spark, LISTING_SCHEMA)
        )


def filter_unlisted(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Return rows whose `path` is not in the listing."""
    return join_on(df, listing.select("path"), ["path"], "left_anti")


def _slot(path: str) -> str:
    return f"slot={md5(path.encode(), usedforsecurity=False).hexdigest()}"
