"""Ingest feed files into the history as they arrive, instead of polling daily."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.history.loads import with_batch_keys
from tremorlake.history.store import History
from tremorlake.operators.skew import join_on
from tremorlake.sources import feed
from tremorlake.sources.folder import FolderFeedSource
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import Table
from tremorlake.streaming.base import Progress, TableStream, is_batch_pending


class FeedLoader(TableStream):
    """Apply each file from `source` to `history` as one batch, quarantining invalid lines in `table`.

    The input stream, `source.arrivals()`, contains only file notifications. Each micro-batch reads
    those files in full, along with any earlier files that are still pending. The result is therefore
    independent of the trigger size and the order in which Spark discovers part files.
    """

    def __init__(self, history: History, source: FolderFeedSource, folder: str):
        super().__init__(
            history.spark, folder, Table(history.spark, f"{folder}/quarantine")
        )
        self.history = history
        self.source = source

    def has_absorbed(self, progress: Progress) -> bool:
        """Always return False: the history is committed last and tracks processed files in its own ledger."""
        return False

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        arrival_key = F.struct("landed_at", "file_id")
        arrived_df = self.source.files().filter(
            arrival_key <= batch_df.agg(F.max(arrival_key)).scalar()
        )
        pending_df = materialize(
            self.history.not_yet_applied(with_batch_keys(arrived_df))
        )
        if self.table.exists() and pending_df.isEmpty():
            return
        lines_df = join_on(
            self.source.lines(pending_df),
            pending_df.select("file_id", "landed_at"),
            ["file_id"],
        )
        with self.history.new_stage() as scratch:
            parsed_df = scratch.keep(feed.parse_lines(lines_df))
            if is_batch_pending(self.table, progress):
                self.table.append(feed.bad_lines(parsed_df), progress)
            self.history.apply_batches(
                with_batch_keys(feed.filter_valid_rows(parsed_df)), batches=pending_df
            )

    def read(self) -> DataFrame:
        return self.history.read()

    def quarantined(self) -> DataFrame:
        return self.table.read()
