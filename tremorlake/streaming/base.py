"""Base class for streaming jobs with a checkpoint, an output table and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.shaping import create_empty_df
from tremorlake.session import defaults
from tremorlake.storage.scratch import materialize, owning_results
from tremorlake.storage.table import Table

# Revisions can arrive arbitrarily late, so state is never evicted and must be stored on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BEFORE_FIRST_BATCH = -1

Progress = dict[str, int]


class TableStream(ABC):
    """A streaming job that maintains `table` and stores its checkpoint under `folder`.

    On restart, Spark replays the unfinished micro-batch. The batch id is committed atomically with
    the data, so a batch that is already in the table is skipped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.folder = folder
        self.table = table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        """Apply one prepared micro-batch to the table, storing `progress` as commit metadata."""

    def has_absorbed(self, progress: Progress) -> bool:
        return not is_batch_pending(self.table, progress)

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '5 minutes', or with `availableNow` if omitted."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with defaults(self.spark, _ROCKSDB_STATE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the output."""
        self.start(stream_df).awaitTermination()
        if not self.table.exists():
            self._take(
                self.prepare(create_empty_df(self.spark, stream_df.schema)),
                _BEFORE_FIRST_BATCH,
            )
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the streaming query's state update exactly once. Downstream steps
        # run as regular batch queries, with adaptive query execution and size statistics.
        progress = {"micro_batch": batch_id}
        with owning_results(self.spark):
            batch_df = materialize(batch_df)
            if not self.has_absorbed(progress):
                self.absorb(batch_df, progress)


def is_batch_pending(table: Table, progress: Progress) -> bool:
    """Return True if the micro-batch has not been committed to the table yet."""
    last_batch_id = table.head().notes.get("micro_batch")
    return last_batch_id is None or last_batch_id < progress["micro_batch"]
