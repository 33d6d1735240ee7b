"""Sources that read feed files written to a directory by an external process."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.epoch import EPOCH, MS_PER_DAY, floor_div, timestamp_literal
from tremorlake.operators.skew import join_on

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FolderFeedSource(ABC):
    """Base source for feed files under `folder`. Files must appear atomically: write them elsewhere, then rename."""

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """Return the `file_id`, `path` and `landed_at` of each non-empty file without reading its content."""
        return self._described(
            self._open(self.spark.read, "binaryFile", _BINARY_FILE_SCHEMA)
        ).distinct()

    def arrivals(self, files_per_trigger: int | None = None) -> DataFrame:
        """Return a stream of new files with the same schema as `files()`, one row per part file."""
        reader = self.spark.readStream
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return self._described(self._open(reader, "binaryFile", _BINARY_FILE_SCHEMA))

    def lines(self, files: DataFrame) -> DataFrame:
        """Read each `line` and its `file_id` for a subset of `files()`. Files that landed on other days are pruned."""
        days = [row.day for row in files.select("day").distinct().collect()]
        lines = self._described(
            self._open(self.spark.read, "text", "line string"), "line"
        )
        candidate_lines = lines.filter(F.col("day").isin(days)).select(
            "file_id", "line"
        )
        return join_on(candidate_lines, files, ["file_id"], "left_semi")

    def _described(self, parts: DataFrame, *extra_cols: str) -> DataFrame:
        file_id, path, landed_us = self._identity()
        landed_at = F.timestamp_add("MICROSECOND", landed_us, timestamp_literal(EPOCH))
        day = floor_div(landed_us, 1000 * MS_PER_DAY)
        return parts.select(file_id, path, landed_at, day, *extra_cols).toDF(
            "file_id", "path", "landed_at", "day", *extra_cols
        )

    @abstractmethod
    def _open(self, reader, file_format: str, schema: str) -> DataFrame:
        """Load all part files with a batch or streaming reader."""

    @abstractmethod
    def _identity(self) -> tuple[Column, Column, Column]:
        """Return columns for the ID, path and landing time (epoch microseconds) of each part's feed file."""


@dataclass(frozen=True)
class JsonFeedSource(FolderFeedSource):
    """Source that recursively reads newline-delimited JSON files matching `pattern`.

    The modification time is used as the landing time, so a rewritten file counts as a new delivery.
    """

    pattern: str = "*.ndjson"

    def _open(self, reader, file_format: str, schema: str) -> DataFrame:
        return reader.load(
            self.folder,
            file_format,
            schema,
            pathGlobFilter=self.pattern,
            recursiveFileLookup="true",
        )

    def _identity(self) -> tuple[Column, Column, Column]:
        path = F.col("_metadata.file_path")
        return F.xxhash64(path), path, F.unix_micros("_metadata.file_modification_time")


@dataclass(frozen=True)
class MultipartFeedSource(FolderFeedSource):
    """Source for files too large for one writer, stored as parts in `landed_us=<epoch microseconds>/file_id=<id>/`."""

    def _open(self, reader, file_format: str, schema: str) -> DataFrame:
        return reader.load(
            self.folder, file_format, f"{schema}, landed_us bigint, file_id bigint"
        )

    def _identity(self) -> tuple[Column, Column, Column]:
        return (
            F.col("file_id"),
            F.regexp_extract("_metadata.file_path", "(.*)/", 1),
            F.col("landed_us"),
        )
