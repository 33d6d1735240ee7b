"""Named queries that load or analyze the event history.

The source dataset is read-only. Each load writes the updated history to a new table in the shared
scratch directory and returns that table's rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.history import comparisons, loads, reports, sketches, upkeep
from tremorlake.history.store import History
from tremorlake.operators.skew import join_on
from tremorlake.sources.dataset import (
    CATALOG_TIME,
    LOOKBACK_TIME,
    TODAY,
    read_table,
    load_stored_catalog,
)
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.responses import land_responses
from tremorlake.storage.scratch import new_scratch_path
from tremorlake.storage.table import Table


def create_seeded_history(spark: SparkSession, data_dir: str) -> History:
    """Create a history table seeded with the dataset's existing versions."""
    return History(
        spark,
        new_scratch_path(spark, "history"),
        inherited=read_table(spark, data_dir, "quake_history"),
    )


def backfill_all_history(
    spark: SparkSession, data_dir: str, today: date = TODAY, replace: bool = False
) -> DataFrame:
    """Land the full catalog, build the history from scratch, and return each row with its source file path."""
    history = History(spark, new_scratch_path(spark, "history"))
    zone = _create_landing_zone(spark)
    loads.backfill(
        history,
        zone,
        load_stored_catalog(spark, data_dir),
        today,
        CATALOG_TIME,
        replace,
    )
    source_paths = zone.lines(zone.files()).select(
        F.get_json_object("line", "$.id").alias("id"), "path"
    )
    return join_on(history.read(), source_paths, ["id"], "left")


def resume_backfill(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill only the windows that have no landed file and return the updated history."""
    history = create_seeded_history(spark, data_dir)
    zone = _create_landing_zone(
        spark, inherited=read_table(spark, data_dir, "landed_files")
    )
    loads.backfill(
        history, zone, load_stored_catalog(spark, data_dir), today, CATALOG_TIME
    )
    return history.read()


def daily_catch_up(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load incrementally from the date of the latest stored event and return the updated history."""
    history = create_seeded_history(spark, data_dir)
    loads.catch_up(
        history,
        _create_landing_zone(spark),
        load_stored_catalog(spark, data_dir),
        today,
        CATALOG_TIME,
    )
    return history.read()


def reload_requested_ranges(
    spark: SparkSession, data_dir: str, replace: bool = True
) -> DataFrame:
    """Reload the manually requested date ranges and return the updated history. Invalid requests are logged."""
    history = create_seeded_history(spark, data_dir)
    requests = read_table(spark, data_dir, "load_requests")
    loads.process_reload_requests(
        history,
        _create_landing_zone(spark),
        load_stored_catalog(spark, data_dir),
        requests,
        replace,
    )
    return history.read()


def load_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending feed files and return the updated history. Invalid files are logged and skipped."""
    history = create_seeded_history(spark, data_dir)
    pending_files = read_table(spark, data_dir, "landed_files").filter("not loaded")
    loads.load_files(history, pending_files, read_table(spark, data_dir, "feed_lines"))
    return history.read()


def load_service_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw API responses, load the resulting files, and return the updated history."""
    history = create_seeded_history(spark, data_dir)
    zone = _create_landing_zone(spark)
    land_responses(zone, read_table(spark, data_dir, "api_responses"), CATALOG_TIME)
    loads.load_landed(history, zone)
    return history.read()


def apply_batch_to_history(
    spark: SparkSession, data_dir: str, loaded_at: datetime = CATALOG_TIME
) -> DataFrame:
    """Apply all staged rows as a single batch and return the updated history."""
    history = create_seeded_history(spark, data_dir)
    history.apply_batch(read_table(spark, data_dir, "staged_rows"), loaded_at)
    return history.read()


def replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batches in load time order and return the updated history."""
    history = create_seeded_history(spark, data_dir)
    history.apply_batches(read_table(spark, data_dir, "staged_rows"))
    return history.read()


def replay_batches_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `replay_batches`, but deduplicate each batch by id and never replace newer content with stale rows."""
    history = create_seeded_history(spark, data_dir)
    history.apply_batches(read_table(spark, data_dir, "staged_rows"), guarded=True)
    return history.read()


def repair_from_catalog(
    spark: SparkSession, data_dir: str, now: datetime = CATALOG_TIME
) -> DataFrame:
    """Load missing or outdated events, soft-delete withdrawn ones, and return the updated history."""
    history = create_seeded_history(spark, data_dir)
    loads.repair(history, read_table(spark, data_dir, "quake_catalog"), now)
    return history.read()


def mend_current_versions(
    spark: SparkSession, data_dir: str, now: datetime = CATALOG_TIME
) -> DataFrame:
    """Replay the staged batches, make each id's latest version its only valid one, and return the history."""
    history = create_seeded_history(spark, data_dir)
    history.apply_batches(read_table(spark, data_dir, "staged_rows"))
    loads.mend(history, now)
    return history.read()


def staged_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions that `replay_batches` would close and insert, without modifying the history."""
    return comparisons.preview_changes(
        read_table(spark, data_dir, "staged_rows"), _read_history(spark, data_dir)
    )


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's content fingerprint and the first row with the same content."""
    return comparisons.compute_fingerprints(read_table(spark, data_dir, "staged_rows"))


def classify_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: classify each staged row as new, reopened, changed or unchanged, and flag stale rows."""
    return comparisons.classify_incoming_rows(
        read_table(spark, data_dir, "staged_rows"), _read_history(spark, data_dir)
    )


def reconcile_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are missing or outdated in the history, or withdrawn from the source catalog."""
    return comparisons.reconcile(
        read_table(spark, data_dir, "quake_catalog"), _read_history(spark, data_dir)
    )


def history_as_of(
    spark: SparkSession, data_dir: str, when: datetime = LOOKBACK_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the catalog."""
    return reports.catalog_as_of(_read_history(spark, data_dir), when)


def revised_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes to each column, and how many of them left the update time unchanged."""
    return reports.column_changes(_read_history(spark, data_dir))


def magnitude_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initially reported magnitudes with current magnitudes, per network."""
    return reports.magnitude_changes(_read_history(spark, data_dir))


def daily_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions inserted, closed and still open on each day."""
    return reports.load_activity(_read_history(spark, data_dir))


def load_lag_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag from event time to first load, per network."""
    return reports.load_lags(_read_history(spark, data_dir))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with an inconsistent version history and the integrity checks they fail."""
    return upkeep.audit(_read_history(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with duplicates and consecutive identical versions merged."""
    compacted = Table(spark, new_scratch_path(spark, "compacted-history"))
    compacted.overwrite(upkeep.compact(_read_history(spark, data_dir)))
    return compacted.read()


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct events loaded per month, per year and overall."""
    return sketches.distinct_events_by_period(_read_history(spark, data_dir))


def approx_frequent_place_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw place strings that are frequent enough to warrant a dedicated rule."""
    return sketches.frequent_place_texts(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_history")


def _create_landing_zone(
    spark: SparkSession, inherited: DataFrame | None = None
) -> LandingZone:
    return LandingZone(spark, new_scratch_path(spark, "landing"), inherited)
