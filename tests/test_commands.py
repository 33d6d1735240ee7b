"""End-to-end tests of the CLI commands, from an empty root directory to a published mart."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, at, event, ms, nested, collect_tuples
from tremorlake.cli import main
from tremorlake.lake import Lake
from tremorlake.sources.dataset import SCHEMAS

FIRST_EVENT = event(
    "first", time=ms("2023-01-20"), updated=1, mag=1.0, place="2 km N of Foo, CA"
)
REVISED_EVENT = FIRST_EVENT | {"properties_updated": 2, "properties_mag": 1.5}
SECOND_EVENT = event(
    "second", time=ms("2023-02-02"), updated=3, mag=2.0, place="Sea of Okhotsk"
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([*map(str, args), "--root", f"{tmp_path}/lake"], spark)


@pytest.fixture
def parquet(tmp_path_factory):
    def write_parquet(table_name, rows):
        path = tmp_path_factory.mktemp("input") / f"{table_name}.parquet"
        pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)
        return path

    return write_parquet


@pytest.fixture
def catalog(parquet):
    return lambda *events: parquet("quake_catalog", map(nested, events))


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes a feed file to the 'in box' landing directory with a given modification time."""

    def write_feed_file(filename, modified_at, *lines):
        path = tmp_path / "in box" / "2023" / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                (line if isinstance(line, str) else json.dumps(nested(line))) + "\n"
                for line in lines
            )
        )
        os.utime(path, (ms(modified_at) / 1000,) * 2)
        return tmp_path / "in box"

    return write_feed_file


def collect_versions(lake):
    return collect_tuples(
        lake.history.read(), "id", "properties_mag", "valid_from", "valid_to"
    )


def test_initial_load_build_and_daily_run_update_history_and_mart(
    run, lake, catalog, capsys
):
    assert (
        run(
            "reload",
            "2023-1-1",
            "2023-02-01",
            "--whole",
            "--catalog",
            catalog(FIRST_EVENT),
            "--now",
            "2023-02-01",
        )
        == 0
    )
    assert run("build") == 0
    assert (
        run(
            "daily",
            "--catalog",
            catalog(REVISED_EVENT, SECOND_EVENT),
            "--now",
            "2023-02-03T06:00+01:00",
        )
        == 0
    )

    assert collect_versions(lake)[0] == (
        "first",
        1.0,
        at("2023-02-01"),
        at("2023-02-03T05:00"),
    )
    assert collect_tuples(lake.mart(), "id", "mag", "place") == [
        ("first", 1.5, "california"),
        ("second", 2.0, "okhotsk"),
    ]

    assert (
        run("sql", "select place from mart join history using (id) where not is_valid")
        == 0
    )
    assert run("unused") == 0
    stdout = capsys.readouterr().out
    assert "|california|" in stdout and stdout.count("event_month=2023-01-01") == 3


def test_repair_inserts_missing_events_and_closes_deleted_events(run, lake, catalog):
    historical_event = event("early", time=ms("1600-01-01"), mag=7.0)
    assert (
        run("backfill", "--catalog", catalog(historical_event), "--now", "1950-02-01")
        == 0
    )
    for run_date in ("2023-03-01", "2023-03-02"):
        assert run("repair", catalog(SECOND_EVENT), "--now", run_date) == 0
    assert collect_versions(lake) == [
        ("early", 7.0, at("1950-02-01"), at("2023-03-01")),
        ("second", 2.0, at("2023-03-01"), None),
    ]


def test_failures_return_nonzero_exit_code(run, catalog, parquet, drop, caplog):
    assert (
        run("catch-up", "--catalog", catalog(FIRST_EVENT)) == 1
        and "full backfill" in caplog.text
    )

    failed_responses_path = parquet(
        "api_responses",
        [(1, "2023-01-01", "2023-02-01", True, at("2023-02-01"), 503, None)],
    )
    assert run("load-responses", failed_responses_path) == 1

    assert (
        run(
            "load-folder",
            drop(
                "2023-01-01_2023-02-01.ndjson", "2023-02-01", FIRST_EVENT, REVISED_EVENT
            ),
        )
        == 0
    )
    assert run("build") == 1 and "warehouse, unique test of id: fail" in caplog.text
    assert run("mend") == 0 and "mended first" in caplog.text
    assert (
        run("gather", "--min-folders", 1)
        == run("build", "--full-refresh")
        == run("watermarks")
        == 0
    )

    with pytest.raises(SystemExit):
        run("reload", "2023-02-30", "2023-03-01", "--catalog", "unread")


def test_load_folder_ingests_files_individually_and_retries_corrected_file(
    run, lake, drop
):
    drop("b_2023-01-01_2023-02-01.ndjson", "2023-02-01", FIRST_EVENT)
    drop("a_2023-01-20_2023-02-01.ndjson", "2023-02-02", REVISED_EVENT)
    drop("2023-02-01_2023-03-01.partial", "2023-02-02", SECOND_EVENT)
    # The truncated JSON line is synthetic test data.
    landing_dir = drop(
        "2023-02-01_2023-03-01.ndjson", "2023-03-01", SECOND_EVENT, '{"id": '
    )
    initial_versions = [
        ("first", 1.0, at("2023-02-01"), at("2023-02-02")),
        ("first", 1.5, at("2023-02-02"), None),
    ]
    assert (
        run("load-folder", landing_dir) == 1
        and collect_versions(lake) == initial_versions
    )

    drop("2023-02-01_2023-03-01.ndjson", "2023-03-12T02:30", SECOND_EVENT)
    for _ in range(2):
        assert run("load-folder", landing_dir) == 0
        assert collect_versions(lake) == [
            *initial_versions,
            ("second", 2.0, at("2023-03-12T02:30"), None),
        ]


def test_follow_folder_quarantines_malformed_lines_and_skips_loaded_files(
    run, lake, drop
):
    assert (
        run(
            "load-folder",
            drop(
                "2023-01-01_2023-02-01.ndjson", "2023-02-01", FIRST_EVENT, REVISED_EVENT
            ),
        )
        == 0
    )
    # The HTML error page is synthetic test data.
    assert (
        run(
            "follow-folder", drop("latest.ndjson", "2023-02-03", SECOND_EVENT, "<html>")
        )
        == 0
    )
    assert [row[:2] for row in collect_versions(lake)] == [
        ("first", 1.0),
        ("first", 1.5),
        ("second", 2.0),
    ]
    assert collect_tuples(lake.quarantine.read(), "line", "reason") == [
        ("<html>", "not_json")
    ]


def test_named_query_validates_parameters_and_writes_output(spark, catalog, tmp_path):
    query_args = [
        "query",
        "events_in_range",
        str(catalog(FIRST_EVENT, SECOND_EVENT).parent),
        "--output",
        f"{tmp_path}/flat",
    ]
    with pytest.raises(SystemExit, match="does not take today=2023-02-01"):
        main([*query_args, "--set", "today=2023-02-01"], spark)
    assert main([*query_args, "--set", "start=2023-02-01"], spark) == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/flat"), "id") == [("second",)]
