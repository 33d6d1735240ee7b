"""Export a table's published snapshot as a plain Parquet directory that can be read without this library."""

from __future__ import annotations

import json
from contextlib import ExitStack
from typing import Any

from tremorlake.storage.files import HadoopFileSystem, generate_unique_name
from tremorlake.storage.folders import write_partitioned
from tremorlake.storage.scratch import Scratch
from tremorlake.storage.table import Table

# Snapshot metadata key identifying the run that published the table.
PUBLISHING_RUN = "publishing_run"
_MARKER = "_published.json"


class PublishedTable:
    """A Parquet export of `table`, with the same partitioning, at the stable, dedicated path `<parent>/<name>`.

    Each new version is staged alongside it and renamed into place, so readers see either the old or
    the new data, never a mix. Only changed partitions are written; the rest are moved from the previous
    version, which is kept under `<parent>/replaced`. The directory does not exist during these renames.
    If one fails, they are rolled back; if the job is killed, the next `update` rebuilds the directory.
    """

    def __init__(self, table: Table, parent: str, name: str):
        self.table = table
        self.folder = f"{parent}/{name}"
        self._parent = parent
        self._files = HadoopFileSystem(table.spark, parent)

    def edition(self) -> dict[str, Any]:
        """Return the exported `snapshot` number and the `run` that published it, or an empty dict if there is none."""
        marker_path = f"{self.folder}/{_MARKER}"
        return (
            json.loads(self._files.read_text(marker_path))
            if self._files.exists(marker_path)
            else {}
        )

    def update(self) -> None:
        """Export the table's published snapshot unless the directory is already up to date."""
        current_snapshot = self.table.snapshot(self.edition().get("snapshot", 0))
        target_snapshot = self.table.published()
        if current_snapshot.number == target_snapshot.number:
            return
        partition_col = self.table.partitioning.name
        changed_partitions = self.table.partitions_changed(
            current_snapshot, target_snapshot
        )
        with Scratch(self.table.spark, parent=f"{self._parent}/incoming") as scratch:
            staging_dir = scratch.new_path()
            archive_dir = f"{self._parent}/replaced/{generate_unique_name()}"
            if target_snapshot.folders:
                write_partitioned(
                    self.table.scan(target_snapshot, changed_partitions),
                    partition_col,
                    staging_dir,
                    "parquet",
                    clustered=True,
                )
            else:
                # With no partitions, write an empty Parquet file so readers can still infer the schema.
                self.table.scan(target_snapshot).write.parquet(staging_dir)
            metadata = {
                "snapshot": target_snapshot.number,
                "run": target_snapshot.notes.get(PUBLISHING_RUN),
            }
            self._files.create_text(f"{staging_dir}/{_MARKER}", json.dumps(metadata))

            unchanged_dirs = [
                f"{partition_col}={value}"
                for value in self.table.partitions(target_snapshot) - changed_partitions
            ]
            moves = [(self.folder, archive_dir)] if current_snapshot.number else []
            moves += [
                (f"{archive_dir}/{name}", f"{staging_dir}/{name}")
                for name in unchanged_dirs
            ]
            with ExitStack() as rollback:
                for source, target in (*moves, (staging_dir, self.folder)):
                    self._files.move(source, target)
                    rollback.callback(self._files.move, target, source)
                rollback.pop_all()

    def unused_folders(self) -> list[str]:
        """List superseded versions and directories orphaned by killed runs, for a retention job to expire."""
        parents = (f"{self._parent}/incoming", f"{self._parent}/replaced")
        return [
            f"{parent}/{name}"
            for parent in parents
            for name in self._files.names_in(parent)
        ]
