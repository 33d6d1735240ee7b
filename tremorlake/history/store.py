"""SCD Type 2 history table: one row per event version, with its validity interval."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.content import rows_digest
from tremorlake.functions.epoch import (
    EPOCH,
    millis_to_date,
    timestamp_literal,
    partition_period,
)
from tremorlake.history import upkeep
from tremorlake.operators import versions
from tremorlake.operators.shaping import create_empty_df
from tremorlake.operators.skew import join_on, salted_join, split_by_keys
from tremorlake.operators.versions import BATCH_KEYS
from tremorlake.schema import (
    BIGINT,
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from tremorlake.storage.files import HadoopFileSystem, generate_unique_name
from tremorlake.storage.scratch import Scratch, materialize, owning_results
from tremorlake.storage.table import Partitioning, Snapshot, Table

log = logging.getLogger(__name__)

NOT_NULL_COLUMNS = ("id", "is_valid", "valid_from", "hash_value")

_LEDGER_SCHEMA = build_schema(
    {"loaded_at": TIMESTAMP_NTZ, "batch_id": BIGINT, "digest": BIGINT}
)
_CLOSED_PARTITION_PREFIX = "closed"


class EmptyHistory(LookupError):
    """The history has no event to start an incremental load from."""


class BatchClash(ValueError):
    """A batch has the same load time and id as an already applied batch, but different rows."""


class History:
    """The history table at `path`. Until the first load, reads return the `inherited` seed rows, if any.

    The partition column is `shelf`. Closed versions are immutable and are partitioned by the month
    they were closed. Valid versions are partitioned by event time. A load scans their ids, reads full
    rows only from partitions containing incoming ids, and rewrites the partitions where it closes versions.

    A ledger of applied batches is committed atomically with the data, so a job can be
    restarted at any point without applying a batch twice or skipping one.
    """

    def __init__(
        self, spark: SparkSession, path: str, inherited: DataFrame | None = None
    ):
        self.spark = spark
        self.table = Table(
            spark, path, Partitioning("shelf", _partition_key()), NOT_NULL_COLUMNS
        )
        self._inherited = inherited

    def read(self) -> DataFrame:
        """Return all versions."""
        return (self.table.read() if self.table.exists() else self._first_rows()).to(
            HISTORY_SCHEMA
        )

    def create_if_missing(self) -> None:
        """Create an empty table with the history schema, unless the table exists or has seed rows."""
        if self._inherited is None and not self.table.exists():
            self.table.overwrite(self.read())

    def new_stage(self) -> Scratch:
        """Return a new staging directory. If a killed run leaves it behind, `unused_folders` lists it."""
        return Scratch(self.spark, parent=f"{self.table.path}/stages")

    def unused_folders(self) -> list[str]:
        """List superseded data and ledger directories and orphaned staging directories, for a retention job to expire."""
        path = self.table.path
        fs = HadoopFileSystem(self.spark, self.table.path)
        auxiliary_dirs = {
            f"{subdir}/{name}"
            for subdir in ("ledgers", "stages")
            for name in fs.names_in(f"{path}/{subdir}")
        }
        auxiliary_dirs.discard(self.table.head().notes.get("ledger"))
        return self.table.unused_folders() + [
            f"{path}/{folder}" for folder in sorted(auxiliary_dirs)
        ]

    def not_yet_applied(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose batch key (`loaded_at`, `batch_id`) is not in the ledger."""
        return join_on(rows, self._ledger(self.table.head()), BATCH_KEYS, "left_anti")

    def apply_batch(self, rows: DataFrame, loaded_at: datetime) -> None:
        """Apply event rows as one batch."""
        self.apply_batches(rows.withColumn("loaded_at", timestamp_literal(loaded_at)))

    def apply_batches(
        self,
        incoming: DataFrame,
        guarded: bool = False,
        batches: DataFrame | None = None,
    ) -> None:
        """Apply all new batches in `incoming` in one commit, with the same result as applying them sequentially.

        Batches are keyed by `loaded_at`, plus `batch_id` if that column is present. A batch is skipped
        only if it was already applied with identical rows. Different rows with a known load time
        form a new batch, or raise BatchClash if they also reuse the `batch_id`.

        By default the last write wins, even if its content is older. If `guarded`, each batch is deduplicated
        to the latest row per id, by update time and then `row_id`, and never replaces newer content.
        Pass all batch keys as `batches` to also record empty batches in the ledger.
        """
        head = self.table.head()
        ledger = self._ledger(head)
        with owning_results(self.spark):
            new_batches = _find_new_batches(incoming, batches, ledger)
            if new_batches is None:
                return
            join_keys = [name for name in BATCH_KEYS if name in incoming.columns]
            incoming = versions.with_batch_id(
                join_on(incoming, new_batches, join_keys, "left_semi")
            )

            ids = versions.materialize_ids(incoming)
            current = self._valid_near(head, ids)
            if guarded:
                incoming = materialize(versions.drop_stale_rows(current, incoming))
            changes = materialize(versions.plan_changes(current, incoming, ids))
            new_ledger_dir = f"ledgers/{generate_unique_name()}"
            ledger.unionByName(new_batches).hint("rebalance").write.parquet(
                f"{self.table.path}/{new_ledger_dir}"
            )
            inserted = versions.build_new_versions(incoming, changes)
            self._close_and_insert(
                head,
                current,
                versions.get_version_closures(changes),
                inserted,
                ledger=new_ledger_dir,
            )

    def correct(self, rows: DataFrame, withdrawn: DataFrame, now: datetime) -> None:
        """Atomically apply `rows` as a batch and soft-delete a separate set of `withdrawn` ids.

        Intended for corrections derived from the current table state, which need no ledger entry.
        """
        head = self.table.head()
        incoming = versions.with_batch_id(
            rows.withColumn("loaded_at", timestamp_literal(now))
        )
        with owning_results(self.spark):
            ids = versions.materialize_ids(rows)
            current = self._valid_near(head, ids.union(withdrawn.select("id")))
            changes = materialize(versions.plan_changes(current, incoming, ids))
            closures = versions.get_version_closures(changes).unionByName(
                versions.build_soft_deletes(withdrawn, now)
            )
            self._close_and_insert(
                head, current, closures, versions.build_new_versions(incoming, changes)
            )

    def mend(self, now: datetime) -> DataFrame:
        """For each id with a valid version, make its latest version the only valid one. Return the repaired ids."""
        head = self.table.head()
        all_versions = self.read()
        inconsistent_ids = materialize(upkeep.find_inconsistent_ids(all_versions))
        if not inconsistent_ids.isEmpty():
            with owning_results(self.spark):
                repaired = upkeep.mended(
                    salted_join(all_versions, inconsistent_ids, ["id"], "left_semi"),
                    now,
                )
                self._write(
                    head,
                    self._valid(head),
                    inconsistent_ids,
                    partial(_exclude_ids, ids=inconsistent_ids),
                    repaired,
                )
        return inconsistent_ids

    def _valid(self, head: Snapshot, partitions: set[str] | None = None) -> DataFrame:
        if not head.number:
            return self._first_rows().filter("is_valid")
        if partitions is None:
            partitions = {
                name
                for name in self.table.partitions(head)
                if not name.startswith(_CLOSED_PARTITION_PREFIX)
            }
        return self.table.scan(head, partitions)

    def _valid_near(self, head: Snapshot, ids: DataFrame) -> DataFrame:
        """Return the valid versions in partitions containing any of `ids`. Pruning reads only the id column."""
        return self._valid(head, self._shelves_with(head, self._valid(head), ids))

    def _shelves_with(
        self, head: Snapshot, valid: DataFrame, ids: DataFrame
    ) -> set[str]:
        return (
            self.table.partitions_of(salted_join(valid, ids, ["id"], "left_semi"))
            if head.folders
            else set()
        )

    def _close_and_insert(
        self,
        head: Snapshot,
        valid: DataFrame,
        closures: DataFrame,
        inserted: DataFrame,
        **notes: str,
    ) -> None:
        self._write(
            head,
            valid,
            closures,
            lambda rows: versions.close_versions(rows, closures),
            inserted,
            **notes,
        )

    def _write(
        self,
        head: Snapshot,
        valid: DataFrame,
        ids: DataFrame,
        transform: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        inserted: DataFrame,
        **notes: str,
    ) -> None:
        """Rewrite the partitions of `valid` that contain `ids`. The first write includes all seed rows.

        `transform` takes the valid versions in those partitions and returns (processed rows, passthrough rows).
        """
        affected_partitions = self._shelves_with(head, valid, ids)
        processed, passthrough = transform(
            self.table.rows(head, affected_partitions) if head.number else valid
        )
        if not head.number:
            passthrough = passthrough.unionByName(
                self._first_rows().filter("is_valid is not true")
            )
        rows = self.table.cluster(
            *(df.to(HISTORY_SCHEMA) for df in (passthrough, processed, inserted))
        )
        self.table.swap(
            head, affected_partitions, rows.to(HISTORY_SCHEMA), notes, clustered=True
        )

    def _first_rows(self) -> DataFrame:
        if self._inherited is None:
            return create_empty_df(self.spark, HISTORY_SCHEMA)
        return self._inherited.select(HISTORY_COLUMNS)

    def _ledger(self, snapshot: Snapshot) -> DataFrame:
        if "ledger" not in snapshot.notes:
            return create_empty_df(self.spark, _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self.table.path}/{snapshot.notes['ledger']}"
        )


def last_event_time(history: DataFrame) -> datetime:
    """Return the latest event time across all versions, in UTC."""
    millis = history.agg(F.max("properties_time")).first()[0]
    if millis is None:
        raise EmptyHistory(
            "the history holds no event time to catch up from; run the full backfill first"
        )
    return EPOCH + timedelta(milliseconds=millis)


def get_last_load_time(history: DataFrame) -> datetime | None:
    """Return when a version was last opened or closed. Unlike event times, load times do not come from the feed."""
    return history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]


def _find_new_batches(
    incoming: DataFrame, batches: DataFrame | None, ledger: DataFrame
) -> DataFrame | None:
    """Return ledger entries for unapplied batches, or None if there are none. `batch_id` defaults to the digest."""
    digests = incoming.groupBy(
        [name for name in BATCH_KEYS if name in incoming.columns]
    ).agg(rows_digest().alias("digest"))
    if "batch_id" not in digests.columns:
        digests = digests.withColumn("batch_id", F.col("digest"))
    if batches is not None:
        digests = digests.join(
            batches.select(BATCH_KEYS).distinct(), BATCH_KEYS, "full"
        )
    applied = ledger.select(*BATCH_KEYS, F.struct("digest").alias("applied"))
    batch_status = materialize(join_on(digests, applied, BATCH_KEYS, "left"))

    is_new = F.col("applied").isNull()
    conflicting_key = F.when(
        ~is_new & ~F.col("applied.digest").eqNullSafe(F.col("digest")),
        F.struct(*BATCH_KEYS),
    )
    n_batches, n_new, conflict = batch_status.agg(
        F.count("*"), F.count_if(is_new), F.min(conflicting_key)
    ).first()
    if conflict:
        raise BatchClash(
            f"batch {conflict.batch_id} of {conflict.loaded_at} was applied before with other rows"
        )
    if n_new < n_batches:
        log.info("skipping %d batches that were applied before", n_batches - n_new)
    return batch_status.filter(is_new).select(_LEDGER_SCHEMA.names) if n_new else None


def _exclude_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop rows matching `ids` and return the rest as (anti-joined rows, unshuffled passthrough rows)."""
    affected, passthrough = split_by_keys(rows, ids, ["id"])
    return salted_join(affected, ids, ["id"], "left_anti"), passthrough


def _partition_key() -> Column:
    """Build a version's partition key: 'closed-YYYY-MM', 'undated', or the period of its event time."""
    period = F.coalesce(
        partition_period(millis_to_date(F.col("properties_time"))), F.lit("undated")
    )
    closed_key = F.concat_ws(
        "-",
        F.lit(_CLOSED_PARTITION_PREFIX),
        F.col("valid_to").cast("date").cast("string").substr(1, 7),
    )
    return F.when(~F.col("is_valid"), closed_key).otherwise(period)
