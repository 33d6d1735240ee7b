"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import importlib
import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.epoch import as_utc
from tremorlake.history import loads
from tremorlake.history.store import BatchClash, EmptyHistory
from tremorlake.lake import Lake
from tremorlake.layers.refresh import Increment, SchemaChanged, SchemaPolicy
from tremorlake.session import get_spark_session
from tremorlake.sources.dataset import read_with_schema
from tremorlake.sources.folder import JsonFeedSource
from tremorlake.sources.responses import land_responses
from tremorlake.sources.service import Service, StoredCatalog
from tremorlake.sources.web import ServiceError, WebService
from tremorlake.storage.scratch import owning_results

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "history",
    "layers",
    "dashboard",
    "seismicity",
    "learning",
    "streaming",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a data test failed or a window or file was not loaded."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    session = spark or get_spark_session()
    try:
        with owning_results(session):
            return 0 if options.run(session, options) else 1
    except (BatchClash, EmptyHistory, SchemaChanged, ServiceError) as error:
        log.error("%s", error)
        return 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in the `queries` modules that return a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(f"tremorlake.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }


def _backfill(spark: SparkSession, options: Namespace) -> bool:
    """Backfill all events since 1568, or only the windows that are still missing."""
    lake = _create_lake(spark, options)
    service = _create_service(spark, options)
    now = options.now
    return _check_all_loaded(
        loads.backfill(
            lake.history, lake.zone, service, now.date(), now, options.replace
        )
    )


def _catch_up(spark: SparkSession, options: Namespace) -> bool:
    """Load events incrementally, starting from the date of the latest stored event."""
    lake = _create_lake(spark, options)
    service = _create_service(spark, options)
    now = options.now
    return _check_all_loaded(
        loads.catch_up(lake.history, lake.zone, service, now.date(), now)
    )


def _reload(spark: SparkSession, options: Namespace) -> bool:
    """Reload a date range from its landed files, or from the service with --replace."""
    lake = _create_lake(spark, options)
    service = _create_service(spark, options)
    dates = (options.start, options.end)
    reload_kwargs = {"replace": options.replace, "by_month": not options.whole}
    return _check_all_loaded(
        loads.reload_range(
            lake.history, lake.zone, service, *dates, options.now, **reload_kwargs
        )
    )


def _load_responses(spark: SparkSession, options: Namespace) -> bool:
    """Land and load previously fetched API responses."""
    lake = _create_lake(spark, options)
    responses = read_with_schema(spark, "api_responses", options.responses)
    outcomes = land_responses(lake.zone, responses, options.now, options.replace)
    return (
        _check_all_loaded(loads.load_landed(lake.history, lake.zone))
        and outcomes.filter("outcome = 'failed'").isEmpty()
    )


def _load_folder(spark: SparkSession, options: Namespace) -> bool:
    """Load new files from a folder, rejecting any file that contains an invalid line."""
    return _check_all_loaded(
        loads.load_landed(
            _create_lake(spark, options).history, JsonFeedSource(spark, options.folder)
        )
    )


def _follow_folder(spark: SparkSession, options: Namespace) -> bool:
    """Stream files from a folder as they arrive, quarantining invalid lines."""
    source = JsonFeedSource(spark, options.folder)
    _create_lake(spark, options).feed_loader(source).start(
        source.arrivals(), options.every
    ).awaitTermination()
    return True


def _repair(spark: SparkSession, options: Namespace) -> bool:
    """Reconcile the history with a full catalogue snapshot, expiring events missing from the snapshot."""
    catalog = read_with_schema(spark, "quake_catalog", options.catalog)
    findings = loads.repair(_create_lake(spark, options).history, catalog, options.now)
    log.info("repaired events: %s", dict(findings.groupBy("finding").count().collect()))
    return True


def _mend(spark: SparkSession, options: Namespace) -> bool:
    """Make the latest version of each id its only valid version, to unblock a failing build."""
    return _output_result(
        loads.mend(_create_lake(spark, options).history, options.now), options
    )


def _build(spark: SparkSession, options: Namespace) -> bool:
    """Refresh, test and publish the staging, warehouse and mart layers."""
    policy = SchemaPolicy(options.on_schema_change)
    strategy = Increment(options.increment)
    return (
        not _create_lake(spark, options)
        .build(options.full_refresh, options.test_run, policy, strategy)
        .failed
    )


def _daily(spark: SparkSession, options: Namespace) -> bool:
    """Run a catch-up load, then refresh the layers."""
    lake = _create_lake(spark, options)
    service = _create_service(spark, options)
    load_results, build_result = lake.run_day(
        service, options.now, Increment(options.increment)
    )
    return _check_all_loaded(load_results) and not build_result.failed


def _sql(spark: SparkSession, options: Namespace) -> bool:
    """Run Spark SQL against the history, staging, warehouse and mart views."""
    _create_lake(spark, options).register_views()
    return _output_result(spark.sql(options.statement), options)


def _watermarks(spark: SparkSession, options: Namespace) -> bool:
    """Show the watermarks of the history and each materialized layer."""
    return _output_result(_create_lake(spark, options).watermarks(), options)


def _gather(spark: SparkSession, options: Namespace) -> bool:
    """Compact partitions fragmented by many small loads."""
    log.info(
        "gathered %d partitions",
        _create_lake(spark, options).gather(options.min_folders),
    )
    return True


def _unused(spark: SparkSession, options: Namespace) -> bool:
    """List folders superseded by later writes or orphaned by killed runs, for a retention job."""
    for folder in _create_lake(spark, options).unused_folders():
        print(folder)
    return True


def _query(spark: SparkSession, options: Namespace) -> bool:
    """Run a named query on a folder of Parquet tables."""
    query = discover_queries()[options.name]
    parameters = dict(_parse_query_parameter(query, setting) for setting in options.set)
    return _output_result(query(spark, options.data_dir, **parameters), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tremorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    fetch_options = (_lake_options, _service_options, _clock_option)
    add_command("backfill", _backfill, *fetch_options, _replace_option)
    add_command("catch-up", _catch_up, *fetch_options)
    add_command("daily", _daily, *fetch_options, _increment_option)

    reload = add_command("reload", _reload, *fetch_options, _replace_option)
    reload.add_argument("start", type=_typed_date, help="first day, YYYY-MM-DD")
    reload.add_argument("end", type=_typed_date, help="day after the last, YYYY-MM-DD")
    reload.add_argument(
        "--whole",
        action="store_true",
        help="fetch the range as one window, not by month",
    )

    responses = add_command(
        "load-responses", _load_responses, _lake_options, _clock_option, _replace_option
    )
    responses.add_argument("responses", help="Parquet table of fetched pages")
    add_command("load-folder", _load_folder, _lake_options).add_argument(
        "folder", help="folder of *.ndjson files"
    )

    follow = add_command("follow-folder", _follow_folder, _lake_options)
    follow.add_argument("folder", help="folder of *.ndjson files")
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    repair = add_command("repair", _repair, _lake_options, _clock_option)
    repair.add_argument(
        "catalog", help="Parquet table of all the service's event records"
    )

    build = add_command("build", _build, _lake_options, _increment_option)
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild every layer"
    )
    build.add_argument(
        "--test-run", action="store_true", help="try the models on a hundred rows"
    )
    build.add_argument(
        "--on-schema-change",
        choices=[policy.value for policy in SchemaPolicy],
        default="fail",
    )

    add_command("sql", _sql, _lake_options, _output_options).add_argument("statement")
    add_command("mend", _mend, _lake_options, _clock_option, _output_options)
    add_command("watermarks", _watermarks, _lake_options, _output_options)
    compact = add_command("gather", _gather, _lake_options)
    compact.add_argument(
        "--min-folders",
        type=int,
        default=16,
        help="leave partitions in fewer alone (default: 16)",
    )
    add_command("unused", _unused, _lake_options)

    query = add_command("query", _query, _output_options)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="folder with the input tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as today=2024-06-01",
    )
    return parser


def _lake_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--root",
        required=True,
        help="folder of the landed files, the history and the layers",
    )
    command.add_argument(
        "--environment", default="dev", help="which set of layers to use (default: dev)"
    )
    command.add_argument(
        "--inherit-history",
        help="Parquet history to continue, if the root has none yet",
    )


def _service_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help="address of an FDSN event service, without /query"
    )
    source_group.add_argument(
        "--catalog", help="Parquet table of event records, in place of the service"
    )


def _clock_option(command: ArgumentParser) -> None:
    now = as_utc(datetime.now(timezone.utc))
    command.add_argument(
        "--now",
        type=_utc_time,
        default=now,
        help="load time, and so today's date (default: now)",
    )


def _replace_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--replace", action="store_true", help="land windows again that have a file"
    )


def _increment_option(command: ArgumentParser) -> None:
    choices = [strategy.value for strategy in Increment]
    command.add_argument(
        "--increment",
        choices=choices,
        default="update_time",
        help="load_time misses no late rows",
    )


def _output_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print if there is no --output (default: 20)",
    )


def _utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _typed_date(text: str) -> str:
    try:
        return loads.parse_date(text).isoformat()
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def _parse_query_parameter(query: Callable, setting: str) -> tuple[str, object]:
    """Parse 'name=value', converting the value to the type of that query parameter's default."""
    name, _, raw_value = setting.partition("=")
    booleans = {"true": True, "false": False}
    parsers = {
        date: date.fromisoformat,
        datetime: _utc_time,
        bool: lambda value: booleans[value],
        str: str,
    }
    try:
        return name, parsers[type(inspect.signature(query).parameters[name].default)](
            raw_value
        )
    except (KeyError, ValueError):
        raise SystemExit(f"{query.__name__} does not take {setting}") from None


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    seed_history = (
        read_with_schema(spark, "quake_history", options.inherit_history)
        if options.inherit_history
        else None
    )
    return Lake(spark, options.root, options.environment, seed_history)


def _create_service(spark: SparkSession, options: Namespace) -> Service:
    if options.service_url:
        return WebService(spark, options.service_url)
    return StoredCatalog(read_with_schema(spark, "quake_catalog", options.catalog))


def _output_result(result: DataFrame, options: Namespace) -> bool:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)
    return True


def _check_all_loaded(load_results: DataFrame) -> bool:
    n_files, n_loaded, n_lines, n_rejected = load_results.selectExpr(
        "count(*)",
        "count_if(verdict = 'ok')",
        "coalesce(sum(if(verdict = 'ok', n_lines, 0)), 0)",
        "count_if(verdict not in ('ok', 'empty'))",
    ).first()
    log.info(
        "loaded %d lines from %d of %d waiting files; %d rejected",
        n_lines,
        n_loaded,
        n_files,
        n_rejected,
    )
    return not n_rejected
