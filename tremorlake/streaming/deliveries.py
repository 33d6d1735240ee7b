"""Streaming jobs that deduplicate or monitor delivered rows and append the results to a table.

Their state is unbounded, and a single hot id or duplicated row can make up much of a batch. State
is therefore stored in tables, which each micro-batch is joined against after being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions.content import revision_key
from tremorlake.functions.epoch import millis_to_date, partition_period
from tremorlake.operators.ordered import with_preceding_max
from tremorlake.operators.skew import (
    get_max_row_per_key,
    detect_hot_keys,
    join_on,
    salted_join,
)
from tremorlake.schema import EVENT_COLUMNS
from tremorlake.storage.table import Partitioning, Table
from tremorlake.streaming.base import Progress, TableStream, is_batch_pending


class DistinctRevisions(TableStream):
    """Deduplicate rows on all 32 event columns, regardless of how often or how late duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = Partitioning(
            "update_period",
            partition_period(millis_to_date(F.col("properties_updated"))),
        )
        super().__init__(
            spark, folder, Table(spark, f"{folder}/revisions", partitioning)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*EVENT_COLUMNS, revision_key().alias("revision"))

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        new_df = batch_df
        if self.table.exists():
            # Duplicates share the same update time, so only the batch's partitions need to be scanned.
            existing_df = self.table.rows(
                self.table.head(), self.table.partitions_of(batch_df)
            )
            new_df = salted_join(
                batch_df, existing_df.select("revision"), ["revision"], "left_anti"
            )
        self.table.append(new_df.distinct(), progress)

    def read(self) -> DataFrame:
        return super().read().drop("revision")


class LateArrivals(TableStream):
    """Count the rows per batch that an incremental model would load, skip as late, or skip for a null update time.

    Each batch (the rows sharing a `loaded_at` value) must arrive complete and in order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, Table(spark, f"{folder}/batches"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "loaded_at", F.col("properties_updated").alias("updated")
        )

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        prev_watermark = F.lit(self.table.head().notes.get("watermark")).cast("long")
        loads_df = batch_df.groupBy("loaded_at").agg(F.max("updated").alias("newest"))
        window = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        watermarks_df = loads_df.select(
            "loaded_at",
            F.greatest(prev_watermark, F.max("newest").over(window)).alias("watermark"),
        )

        n_late = F.count_if(F.col("updated") <= F.col("watermark"))
        report_df = (
            join_on(batch_df, watermarks_df, ["loaded_at"])
            .groupBy("loaded_at", "watermark")
            .agg(
                F.count("*").alias("n_rows"),
                (F.count("updated") - n_late).alias("n_fresh"),
                n_late.alias("n_late"),
                F.count_if(F.col("updated").isNull()).alias("n_undated"),
            )
        )
        watermark = batch_df.agg(F.greatest(prev_watermark, F.max("updated"))).first()[
            0
        ]
        self.table.append(report_df, {**progress, "watermark": watermark})


class StrongEventAlerts(TableStream):
    """Emit a 'raised' alert when an event reaches `min_mag`, and a 'withdrawn' alert when it drops back below.

    Rows must arrive in (loaded_at, row_id) order. A row with an older update time than a previous
    row for the same id is stale and is skipped.

    The state table holds the latest reading per id, hash-partitioned into `n_buckets` buckets, and a
    micro-batch reads only the buckets for its ids. Set `n_buckets` above the number of ids in a
    typical micro-batch. Once state has been written, the stored bucket count takes precedence.
    """

    _ARRIVAL = ["loaded_at", "row_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_mag: float = 5.0,
        n_buckets: int = 128,
    ):
        self.n_buckets = (
            Table(spark, f"{folder}/readings").head().notes.get("n_buckets", n_buckets)
        )
        partitioning = Partitioning(
            "bucket", F.pmod(F.xxhash64("id"), F.lit(self.n_buckets))
        )
        super().__init__(
            spark, folder, Table(spark, f"{folder}/readings", partitioning)
        )
        self.alerts = Table(spark, f"{folder}/alerts")
        self.min_mag = min_mag

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = stream_df.selectExpr(
            "id",
            *self._ARRIVAL,
            "properties_updated as updated",
            "properties_mag as mag",
        )
        return readings_df.filter("updated is not null and mag is not null")

    def absorb(self, batch_df: DataFrame, progress: Progress) -> None:
        head = self.table.head()
        buckets = self.table.partitions_of(batch_df)
        state_df = self.table.rows(head, buckets) if head.number else batch_df.limit(0)
        # Commit the state last so that a retry can recompute the alerts from the previous state.
        if is_batch_pending(self.alerts, progress):
            self.alerts.append(self._actions(batch_df, state_df), progress)
        latest_df = get_max_row_per_key(
            batch_df.unionByName(state_df), ["id"], ["updated", *self._ARRIVAL]
        )
        self.table.swap(
            head, buckets, latest_df, {**progress, "n_buckets": self.n_buckets}
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _actions(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        state_df = join_on(
            state_df, batch_df.select("id").distinct(), ["id"], "left_semi"
        )
        readings_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )

        # Update times never decrease across non-stale rows, so the preceding max is the last non-stale row.
        max_exprs = {"last": F.struct("updated", *self._ARRIVAL, "mag")}
        readings_df = with_preceding_max(
            readings_df,
            ["id"],
            self._ARRIVAL,
            max_exprs,
            detect_hot_keys(batch_df, ["id"]),
        )
        is_fresh = F.expr("is_new and (last is null or updated >= last.updated)")
        is_strong = F.col("mag") >= self.min_mag
        was_strong = F.coalesce(F.col("last.mag") >= self.min_mag, F.lit(False))
        action = F.when(is_strong, "raised").otherwise("withdrawn").alias("action")
        return readings_df.filter(is_fresh & (is_strong != was_strong)).select(
            "row_id", "loaded_at", "id", action, "mag"
        )
