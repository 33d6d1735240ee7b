"""Ingestion jobs. Each fetches the files it needs into the landing zone, then loads all pending files.

The two steps commit separately, so a job that fails between them can simply be rerun.
"""

from __future__ import annotations

import logging
import re
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import timestamp_literal
from tremorlake.functions.feed_names import INPUT_DATE_PATTERN
from tremorlake.history.comparisons import reconcile
from tremorlake.history.store import History, last_event_time
from tremorlake.operators.skew import join_on
from tremorlake.operators.versions import BATCH_KEYS
from tremorlake.plans import windows
from tremorlake.session import defaults
from tremorlake.sources import feed
from tremorlake.sources.catalog import flatten_records
from tremorlake.sources.landing import FeedSource, LandingZone
from tremorlake.sources.service import Service
from tremorlake.storage.folders import COMPACT_PARQUET
from tremorlake.storage.scratch import materialize

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 1000
# Use small input partitions: Spark splits scans by size, and compressed JSON is expensive to parse per byte.
_PARSING_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "64k",
}


def backfill(
    history: History,
    zone: LandingZone,
    service: Service,
    today: date,
    now: datetime,
    replace: bool = False,
) -> DataFrame:
    """Load all events before `today`. Without `replace`, a rerun fetches only the missing windows."""
    land_windows(
        zone,
        service,
        windows.plan_backfill(service, today).withColumn(
            "landed_at", timestamp_literal(now)
        ),
        replace,
    )
    return load_landed(history, zone)


def catch_up(
    history: History, zone: LandingZone, service: Service, today: date, now: datetime
) -> DataFrame:
    """Run the daily incremental load from the date of the latest stored event up to `today` (exclusive)."""
    plan = windows.plan_range(service, last_event_time(history.read()).date(), today)
    land_windows(zone, service, plan.withColumn("landed_at", timestamp_literal(now)))
    return load_landed(history, zone)


def reload_range(
    history: History,
    zone: LandingZone,
    service: Service,
    start_date: str,
    end_date: str,
    now: datetime,
    replace: bool = False,
    by_month: bool = True,
) -> DataFrame:
    """Reload the user-supplied range [start_date, end_date) in window order. Raise ValueError for an invalid date.

    Without `replace`, a window that already has a file is not refetched. Its stored lines are replayed,
    which restores their content if a later load has changed it.
    """
    plan = windows.plan_range(
        service, parse_date(start_date), parse_date(end_date), by_month
    )
    plan = materialize(plan.withColumn("landed_at", timestamp_literal(now)))
    land_windows(zone, service, plan, replace)
    if not replace:
        zone.deliver_again(plan)
    return load_landed(history, zone)


def process_reload_requests(
    history: History,
    zone: LandingZone,
    service: Service,
    requests: DataFrame,
    replace: bool = True,
) -> DataFrame:
    """Process a queue of reload requests in one job, using each `requested_at` as the load time.

    Requests with invalid dates are logged and skipped. A window shared by several requests is
    fetched only for the earliest, since refetching in the same job would have no effect. Requests are
    committed to the history's ledger with their rows, so a growing queue can safely be reprocessed.
    """
    ranges = windows.parse_requested_ranges(requests)
    rejected = ranges.filter("not is_valid").select(
        "request_id", "start_date", "end_date"
    )
    _log_rows(rejected, "request %d refused: invalid dates %r to %r")

    batch_columns = {
        "loaded_at": F.col("requested_at"),
        "batch_id": F.xxhash64(F.lit("request"), "request_id"),
    }
    pending = history.not_yet_applied(
        ranges.filter("is_valid").withColumns(batch_columns)
    )
    plan = windows.plan_windows(
        service, pending.select(*BATCH_KEYS, "window_start", "window_end", "by_month")
    )
    by_window = plan.groupBy("path", "window_start", "window_end")
    unique_windows = by_window.agg(
        F.min("loaded_at").alias("landed_at"), F.max("n_events").alias("n_events")
    )
    land_windows(zone, service, unique_windows, replace)
    return load_landed(history, zone, served=pending)


def repair(history: History, catalog: DataFrame, now: datetime) -> DataFrame:
    """Sync the valid versions with a full catalogue snapshot and return the discrepancies found.

    Date-range loads miss events that were withdrawn, or revised long after they occurred.
    """
    findings = materialize(reconcile(catalog, history.read()))
    if not findings.isEmpty():
        upserts = join_on(flatten_records(catalog), findings, ["id"], "left_semi")
        history.correct(upserts, findings.filter("finding = 'withdrawn'"), now)
    return findings


def mend(history: History, now: datetime) -> DataFrame:
    """Resolve duplicate ids that block a build, without calling the service. Log and return the changed ids."""
    changed = history.mend(now)
    _log_rows(changed, "mended %s: it had %d valid versions; its newest was closed: %s")
    return changed


def land_windows(
    zone: LandingZone, service: Service, plan: DataFrame, replace: bool = False
) -> None:
    """Fetch the pending windows in `plan` (window_start, window_end, n_events, path, landed_at) into `zone`."""
    service.land(zone, zone.pending(plan.filter("window_start < window_end"), replace))


def load_landed(
    history: History, source: FeedSource, served: DataFrame | None = None
) -> DataFrame:
    """Load the landed files not yet applied to the history and return their validation results.

    `served` lists additional batches, with no rows of their own, to record in the ledger with the files.
    """
    pending = materialize(history.not_yet_applied(with_batch_keys(source.files())))
    return _load_pending_files(history, pending, source.lines(pending), served)


def load_files(history: History, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply `files` (file_id, path, landed_at) with their `lines`, one batch per file, in landing order.

    A whole file is rejected if any line is invalid or its name has no dates. Rejected files are logged, and
    validation results are returned for all files. Every run restages the flattened rows, so staging data
    left by a killed run is never reused; the history lists it among its unused directories.
    """
    return _load_pending_files(
        history, history.not_yet_applied(with_batch_keys(files)), lines
    )


def with_batch_keys(files: DataFrame) -> DataFrame:
    """Add batch keys to each file, using its landing time as the load time and its id as the tiebreaker."""
    return files.withColumns(
        {"loaded_at": F.col("landed_at"), "batch_id": F.col("file_id")}
    )


def parse_date(text: str) -> date:
    """Parse a user-supplied year-month-day string. Raise ValueError unless it is a valid calendar date."""
    try:
        if re.fullmatch(INPUT_DATE_PATTERN, text):
            return date(*map(int, text.split("-")))
    except ValueError as exc:
        raise ValueError(f"{text!r} is not a calendar date: {exc}") from None
    raise ValueError(f"{text!r} is not a date written YYYY-MM-DD")


def _load_pending_files(
    history: History,
    pending: DataFrame,
    lines: DataFrame,
    served: DataFrame | None = None,
) -> DataFrame:
    history.create_if_missing()
    lines = join_on(
        lines.select("file_id", "line"),
        pending.select("file_id", *BATCH_KEYS),
        ["file_id"],
    )
    is_accepted = F.col("verdict").isin("ok", "empty")
    with history.new_stage() as scratch:
        with defaults(history.spark, _PARSING_CONF | COMPACT_PARQUET):
            staged = scratch.keep(feed.parse_lines(lines))
        results = materialize(
            feed.validate_files(
                pending.select("file_id", "path", "landed_at", *BATCH_KEYS), staged
            )
        )
        rows, rejected = feed.filter_valid_rows(staged), results.filter(
            ~is_accepted
        ).select("file_id", "path", "verdict")
        if _log_rows(rejected, "file %d (%s) not loaded: %s"):
            rows = join_on(rows, rejected, ["file_id"], "left_anti")
        batches = results.filter(is_accepted).select(BATCH_KEYS)
        history.apply_batches(
            rows,
            batches=(
                batches if served is None else batches.union(served.select(BATCH_KEYS))
            ),
        )
    return results.drop(*BATCH_KEYS)


def _log_rows(df: DataFrame, message: str) -> bool:
    """Log up to `_MAX_LOGGED_ROWS` rows, plus the total count at that limit. Return whether any were logged."""
    rows = df.orderBy(df.columns).limit(_MAX_LOGGED_ROWS).collect()
    for row in rows:
        log.warning(message, *row)
    if len(rows) == _MAX_LOGGED_ROWS:
        log.warning("these are the first %d of %d", len(rows), df.count())
    return bool(rows)
