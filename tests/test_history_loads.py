"""Tests for history loads: SCD Type 2 versioning, load jobs and crash recovery."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    LARGE_TITLE_BYTES,
    NO_BROADCAST_CONF,
    DataSet,
    assert_same_rows,
    assert_same_versions,
    at,
    make_large_events,
    parametrize_queries,
    event,
    make_df,
    group_rows,
    apply_batches_sequentially,
    ms,
    nested,
    collect_rows,
    measure_shuffle_bytes,
    stopping_at,
    collect_tuples,
    make_version,
    drop_keys,
    write_tables,
)
from tremorlake.functions.epoch import timestamp_literal
from tremorlake.history import loads, queries, sql
from tremorlake.history.store import BatchClash, EmptyHistory, History
from tremorlake.operators import versions
from tremorlake.schema import EVENT_COLUMNS, EVENT_SCHEMA, HISTORY_SCHEMA, RECORD_SCHEMA
from tremorlake.session import defaults
from tremorlake.sources import sql as sources_sql
from tremorlake.sources.dataset import SCHEMAS
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.service import StoredCatalog
from tremorlake.storage.files import HadoopFileSystem
from tremorlake.storage.scratch import materialize

TODAY = date(2023, 6, 3)
NOW = at("2023-06-03T05:00")


@parametrize_queries(
    (queries.apply_batch_to_history, sql.VERSIONS_AFTER_ONE_BATCH),
    (queries.backfill_all_history, sql.VERSIONS_AFTER_BACKFILL),
    (queries.resume_backfill, sql.VERSIONS_AFTER_RESUMING),
    (queries.daily_catch_up, sql.VERSIONS_AFTER_CATCH_UP),
    (queries.reload_requested_ranges, sql.VERSIONS_AFTER_RELOADING),
    (queries.repair_from_catalog, sql.VERSIONS_AFTER_REPAIR),
)
def test_load_matches_reference_sql(data, query, statement):
    assert_same_versions(data.run(query), data.sql(statement))


def get_staged_batches(data):
    return sorted(group_rows(data.sql("from staged_rows"), "loaded_at").items())


@pytest.mark.parametrize(
    ("query", "guarded"),
    [(queries.replay_batches, False), (queries.replay_batches_guarded, True)],
)
def test_bulk_replay_matches_sequential_batches(data, query, guarded):
    expected = apply_batches_sequentially(
        data.sql("from quake_history"), get_staged_batches(data), guarded
    )
    assert_same_versions(data.run(query), expected)


def test_preview_matches_replay_changes(data):
    def to_multiset(rows):
        return Counter(
            tuple(drop_keys(row, "change", "hash_value").values()) for row in rows
        )

    before = data.sql("from quake_history")
    after = apply_batches_sequentially(before, get_staged_batches(data))
    changes = collect_rows(data.run(queries.staged_version_changes))
    assert to_multiset(changes) == to_multiset(after) - to_multiset(before)
    assert sum(row["change"] == "inserted" for row in changes) == len(after) - len(
        before
    )


def expected_after_pending_files(data, history):
    rows_by_file = group_rows(data.sql(sources_sql.PARSE_FEED_LINES), "file_id")
    files = data.sql(
        f"from ({sources_sql.FEED_FILE_VERDICTS}) join landed_files using (file_id) "
        "where verdict = 'ok' order by landed_at, file_id"
    )
    return apply_batches_sequentially(
        history, [(file["landed_at"], rows_by_file[file["file_id"]]) for file in files]
    )


def test_pending_files_are_applied_in_landing_order(data):
    assert_same_versions(
        data.run(queries.load_feed_files),
        expected_after_pending_files(data, data.sql("from quake_history")),
    )


def test_api_responses_are_loaded_via_landed_files(spark, data, tmp_path):
    unusable_ids = {
        row["response_id"] for row in data.sql(sources_sql.UNUSABLE_RESPONSES)
    }
    responses = data.sql(
        f"from api_responses natural join ({sources_sql.LAND_FEED_FILES})"
    )
    pages_by_path = group_rows(
        (
            response
            for response in responses
            if response["response_id"] not in unusable_ids
        ),
        "path",
    )
    files = [
        (file_id, path, at("2024-07-01T05:00"), False)
        for file_id, path in enumerate(sorted(pages_by_path))
    ]
    lines = [
        (0, file_id, json.dumps(feature))
        for file_id, path, *_ in files
        for page in pages_by_path[path]
        for feature in json.loads(page["body"])["features"]
    ]
    landed_data = DataSet(
        spark, write_tables(tmp_path, {"landed_files": files, "feed_lines": lines})
    )

    expected = expected_after_pending_files(landed_data, data.sql("from quake_history"))
    assert_same_versions(data.run(queries.load_service_responses), expected)


@pytest.mark.parametrize("guarded", [False, True])
def test_restart_applies_each_batch_exactly_once(
    spark, awkward_data, tmp_path, guarded
):
    staged_df = awkward_data.table("staged_rows")
    initial_versions = awkward_data.sql("from quake_history")
    batches = get_staged_batches(awkward_data)
    history = History(spark, str(tmp_path), awkward_data.table("quake_history"))

    history.apply_batches(
        staged_df.filter(f"loaded_at < timestamp_ntz '{batches[2][0]}'"), guarded
    )
    with stopping_at(HadoopFileSystem, "create_text"):
        history.apply_batches(staged_df, guarded)
    assert_same_versions(
        history.read(),
        apply_batches_sequentially(initial_versions, batches[:2], guarded),
    )

    for _ in range(2):
        History(spark, str(tmp_path)).apply_batches(staged_df, guarded)
    assert_same_versions(
        history.read(), apply_batches_sequentially(initial_versions, batches, guarded)
    )
    assert history.table.head().number == 2


@pytest.fixture
def history(spark, tmp_path):
    initial_versions = [
        make_version(event("old", time=ms("2001-01-01"), mag=1.0), "2023-01-01"),
        make_version(
            event("last", time=ms("2023-06-01T10:30"), mag=1.0),
            "2023-06-01",
            "2023-06-02",
        ),
        make_version(event("last", time=ms("2023-06-01T10:30"), mag=2.0), "2023-06-02"),
    ]
    return History(
        spark, f"{tmp_path}/history", make_df(spark, initial_versions, HISTORY_SCHEMA)
    )


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, f"{tmp_path}/landing")


def make_service(spark, last_mag):
    events = [
        event("old", time=ms("2001-01-01"), mag=9.0),
        event("last", time=ms("2023-06-01T10:30"), mag=last_mag),
        event("new", time=ms("2023-06-02T23:59:59.999"), mag=4.0),
        event("today", time=ms("2023-06-03"), mag=5.0),
    ]
    return StoredCatalog(make_df(spark, map(nested, events), RECORD_SCHEMA))


def collect_valid_magnitudes(history):
    return collect_tuples(history.read().filter("is_valid"), "id", "properties_mag")


def test_load_rewrites_only_partitions_where_it_closes_versions(spark, history):
    history.apply_batch(
        make_df(spark, [event("undated")], EVENT_SCHEMA), at("2023-06-03")
    )
    folders_before = set(history.table.head().folders)
    history.apply_batch(
        make_df(spark, [event("last", time=ms("2023-06-01"))], EVENT_SCHEMA),
        at("2023-06-04"),
    )
    assert [
        folder.rpartition("=")[2]
        for folder in folders_before - set(history.table.head().folders)
    ] == ["2023-06"]


def test_empty_batch_writes_nothing(spark, history, tmp_path):
    history.apply_batch(make_df(spark, [], EVENT_SCHEMA), NOW)
    assert not list(tmp_path.iterdir())


def test_null_id_fails_entire_load(spark, history):
    with pytest.raises(SparkRuntimeException, match="required column id is null"):
        history.apply_batch(
            make_df(spark, [event("fine"), event(None)], EVENT_SCHEMA), NOW
        )
    assert history.read().count() == 3


def test_catch_up_recovers_from_crash_and_is_idempotent(spark, history, zone):
    with stopping_at(History, "apply_batches"):
        loads.catch_up(history, zone, make_service(spark, last_mag=3.0), TODAY, NOW)
    assert collect_tuples(zone.files(), "path") == [
        ("feed/2023/06/earthquake_2023-06-01_2023-06-03.ndjson",)
    ]

    # The already landed file is reused, so the later upstream change is not picked up.
    for _ in range(2):
        loads.catch_up(history, zone, make_service(spark, last_mag=8.0), TODAY, NOW)
        assert collect_valid_magnitudes(history) == [
            ("last", 3.0),
            ("new", 4.0),
            ("old", 1.0),
        ]
        assert history.read().count() == 5


def test_catch_up_on_empty_history_requires_backfill(spark, zone, tmp_path):
    with pytest.raises(EmptyHistory, match="full backfill"):
        loads.catch_up(
            History(spark, f"{tmp_path}/none"),
            zone,
            make_service(spark, 1.0),
            TODAY,
            NOW,
        )


def test_backfill_is_idempotent_even_when_files_are_replaced(spark, zone, tmp_path):
    history = History(spark, f"{tmp_path}/new")
    today = date(1950, 3, 1)
    records = [nested(event(day, time=ms(day))) for day in ("1600-01-01", "1950-02-28")]
    catalog = StoredCatalog(make_df(spark, records, RECORD_SCHEMA))
    assert collect_tuples(
        loads.backfill(history, zone, catalog, today, NOW), "verdict"
    ) == [("empty",), ("ok",), ("ok",)]
    first_run_df = history.read()
    file_ids = collect_tuples(zone.files(), "file_id")

    assert loads.backfill(history, zone, catalog, today, at("2023-06-04")).isEmpty()
    assert collect_tuples(zone.files(), "file_id") == file_ids
    loads.backfill(history, zone, catalog, today, at("2023-06-05"), replace=True)
    assert min(collect_tuples(zone.files(), "file_id")) > max(file_ids)
    assert_same_rows(history.read(), first_run_df)


def test_reload_picks_up_corrections_only_with_replace(spark, history, zone):
    def reload(last_mag, now, **options):
        loads.reload_range(
            history,
            zone,
            make_service(spark, last_mag),
            "2023-6-1",
            "2023-06-02",
            at(now),
            **options,
        )
        return dict(collect_valid_magnitudes(history))["last"]

    assert [
        reload(3.0, "2023-06-03"),
        reload(4.0, "2023-06-04"),
        reload(4.0, "2023-06-05", replace=True),
    ] == [3, 3, 4]


@pytest.mark.parametrize(
    "text", ["", "2023-02-29", "01/06/2023", " 2023-06-01", "2023-06-01\n", "20230601"]
)
def test_invalid_date_is_rejected_before_any_write(
    spark, history, zone, tmp_path, text
):
    with pytest.raises(ValueError, match="date"):
        loads.reload_range(
            history, zone, make_service(spark, 1.0), "2023-01-01", text, NOW
        )
    assert not list(tmp_path.iterdir())


def test_rejected_file_is_logged_and_table_is_still_created(spark, tmp_path, caplog):
    files_df = make_df(
        spark,
        [(1, "earthquake_2023-01-01_2023-02-01.ndjson", NOW, False)],
        SCHEMAS["landed_files"],
    )
    # The truncated line is synthetic test data.
    lines_df = make_df(
        spark, [(1, 1, '{"id": "a"}'), (2, 1, '{"id": ')], SCHEMAS["feed_lines"]
    )
    history = History(spark, str(tmp_path))
    loads.load_files(history, files_df, lines_df)

    assert (
        "file 1 (earthquake_2023-01-01_2023-02-01.ndjson) not loaded: bad_lines"
        in caplog.text
    )
    assert (
        history.table.exists()
        and history.read().schema == HISTORY_SCHEMA
        and history.read().isEmpty()
    )
    assert history.table.head().schema == HISTORY_SCHEMA.jsonValue()


def test_second_batch_with_same_load_time_is_applied_or_raises_conflict(spark, history):
    def make_batch(*ids):
        return make_df(spark, map(event, ids), EVENT_SCHEMA)

    for batch_df in (make_batch("a", "b"), make_batch("c"), make_batch("b", "a")):
        history.apply_batch(batch_df, NOW)
    assert [row[0] for row in collect_valid_magnitudes(history)] == [
        "a",
        "b",
        "c",
        "last",
        "old",
    ]
    assert history.table.head().number == 2

    history.apply_batch(make_batch("d").selectExpr("*", "7L as batch_id"), NOW)
    with pytest.raises(BatchClash, match="batch 7"):
        history.apply_batch(make_batch("e").selectExpr("*", "7L as batch_id"), NOW)


def test_repair_commits_once_even_with_reused_load_time(spark, history):
    history.apply_batch(make_df(spark, [event("gone")], EVENT_SCHEMA), NOW)
    loads.repair(history, make_service(spark, last_mag=3.0).records, NOW)
    assert collect_valid_magnitudes(history) == [
        ("last", 3.0),
        ("new", 4.0),
        ("old", 9.0),
        ("today", 5.0),
    ]
    assert history.table.head().number == 2


def test_reprocessing_reload_queue_applies_only_new_requests(spark, history, zone):
    queue = [
        (request_id, at(f"2023-07-0{request_id}"), "2023-06-01", "2023-06-02", True)
        for request_id in (1, 2, 4)
    ]

    def process_requests(requests, last_mag):
        loads.process_reload_requests(
            history,
            zone,
            make_service(spark, last_mag),
            make_df(spark, requests, SCHEMAS["load_requests"]),
        )
        return collect_tuples(
            history.read().filter("valid_from >= '2023-07-01'"),
            "valid_from",
            "properties_mag",
            "valid_to",
        )

    assert (
        process_requests(queue[:2], 3.0)
        == process_requests(queue[:2], 4.0)
        == [(at("2023-07-01"), 3.0, None)]
    )
    assert process_requests(queue, 4.0) == [
        (at("2023-07-01"), 3.0, at("2023-07-04")),
        (at("2023-07-04"), 4.0, None),
    ]


def test_reload_reapplies_landed_file_without_refetching(
    spark, history, zone, tmp_path
):
    loads.reload_range(
        history,
        zone,
        make_service(spark, 3.0),
        "2023-06-01",
        "2023-06-02",
        at("2023-06-03"),
    )
    part_files = list(tmp_path.glob("landing/feed/**/part-*"))
    history.apply_batch(
        make_df(spark, [event("last", mag=4.0)], EVENT_SCHEMA), at("2023-06-04")
    )

    loads.reload_range(
        history,
        zone,
        make_service(spark, 5.0),
        "2023-06-01",
        "2023-06-02",
        at("2023-06-05"),
    )
    assert (3.0, at("2023-06-05")) in collect_tuples(
        history.read().filter("is_valid"), "properties_mag", "valid_from"
    )
    assert list(tmp_path.glob("landing/feed/**/part-*")) == part_files


def test_stored_catalog_windows_land_as_gzipped_json_lines(
    spark, history, zone, tmp_path
):
    loads.reload_range(
        history, zone, make_service(spark, 3.0), "2023-06-01", "2023-06-02", NOW
    )
    (part_file,) = tmp_path.glob("landing/feed/**/part-*.gz")
    records = map(json.loads, gzip.decompress(part_file.read_bytes()).splitlines())
    assert [(record["id"], record["properties"]["mag"]) for record in records] == [
        ("last", 3.0)
    ]
    assert collect_tuples(spark.read.json(str(part_file.parent)), "id") == [("last",)]


def test_small_batch_reads_full_rows_only_from_affected_partitions(
    spark, history, monkeypatch
):
    events = [event(str(year), time=ms(f"{year}-01-01")) for year in (1994, 1995)]
    history.apply_batch(make_df(spark, events, EVENT_SCHEMA), at("2023-06-03"))
    scanned_partitions = set()

    def spy_on(name, func):
        def wrapper(stored_df, *args):
            scanned_partitions.update(
                file.split("/")[-2] for file in stored_df.inputFiles()
            )
            return func(stored_df, *args)

        monkeypatch.setattr(versions, name, wrapper)

    spy_on("plan_changes", versions.plan_changes)
    spy_on("close_versions", versions.close_versions)
    history.apply_batch(
        make_df(spark, [event("1995", mag=1.0)], EVENT_SCHEMA), at("2023-06-04")
    )
    assert scanned_partitions == {"shelf=1995"} and (
        "1995",
        1.0,
    ) in collect_valid_magnitudes(history)


def test_reload_does_not_shuffle_unchanged_rows(spark):
    events = make_large_events(500)
    current_df = make_df(
        spark, [make_version(row, "2023-01-01") for row in events], HISTORY_SCHEMA
    )
    incoming_df = make_df(
        spark, [event("new"), event("id0", mag=1.0), *events[1:]], EVENT_SCHEMA
    )
    batch_df = versions.with_batch_id(
        incoming_df.withColumn("loaded_at", timestamp_literal(NOW))
    )
    inserted_rows = []
    changes_df = materialize(versions.plan_changes(current_df, batch_df))
    with defaults(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: inserted_rows.extend(
                collect_rows(versions.build_new_versions(batch_df, changes_df))
            ),
        )
    assert sorted(row["id"] for row in inserted_rows) == ["id0", "new"]
    assert 0 < shuffle_bytes < len(events) * LARGE_TITLE_BYTES / 2


def test_first_load_copies_initial_versions_without_shuffling_them(spark, tmp_path):
    events = make_large_events(5000, time=ms("2023-01-10"))
    initial_versions = [
        make_version(row, "2023-02-01", "2023-03-01" if i % 2 else None)
        for i, row in enumerate(events)
    ]
    history = History(
        spark,
        str(tmp_path),
        materialize(make_df(spark, initial_versions, HISTORY_SCHEMA).coalesce(1)),
    )
    batch = [event("new"), event("id0", mag=1.0), *events[1:3]]
    with defaults(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: history.apply_batch(make_df(spark, batch, EVENT_SCHEMA), NOW)
        )
    assert_same_versions(
        history.read(), apply_batches_sequentially(initial_versions, [(NOW, batch)])
    )
    assert 0 < shuffle_bytes < len(events) * LARGE_TITLE_BYTES / 4


def test_loads_never_rewrite_closed_versions(spark, history):
    closed_folders = set()
    for i, day in enumerate(("2023-06-03", "2023-06-04", "2023-07-01")):
        history.apply_batch(
            make_df(spark, [event("last", mag=5.0 + i)], EVENT_SCHEMA), at(day)
        )
        folders_before, closed_folders = closed_folders, {
            folder for folder in history.table.head().folders if "closed" in folder
        }
        assert folders_before < closed_folders
    assert sorted(folder.rpartition("=")[2] for folder in closed_folders) == [
        "closed-2023-06"
    ] * 2 + ["closed-2023-07"]


def test_staging_folder_of_killed_load_is_listed_as_unused(spark, history):
    staged_df = history.new_stage().keep(spark.range(1))
    (unused_folder,) = history.unused_folders()
    assert all(unused_folder in file for file in staged_df.inputFiles())


def test_mend_makes_latest_version_current_for_each_id(data):
    def sort_key(row):
        sort_columns = ["properties_updated", "is_valid", "valid_from", *EVENT_COLUMNS]
        return [(row[name] is not None, row[name]) for name in sort_columns]

    expected = apply_batches_sequentially(
        data.sql("from quake_history"), get_staged_batches(data)
    )
    now = at("2024-07-01T05:00")
    for rows in group_rows(expected, "id").values():
        latest = max(rows, key=sort_key)
        current_rows = [row for row in rows if row["is_valid"]]
        if current_rows and not latest["is_valid"]:
            expected.append(
                latest | {"is_valid": True, "valid_from": now, "valid_to": None}
            )
        for row in current_rows:
            if row is not latest:
                row.update(is_valid=False, valid_to=now)
    assert_same_versions(data.run(queries.mend_current_versions), expected)


def test_mend_reports_repaired_ids_and_is_idempotent(spark, tmp_path):
    initial_versions = [
        *[make_version(event("twice", updated=1), "2023-01-01")] * 2,
        make_version(event("went back", updated=2), "2023-01-01", "2023-01-02"),
        make_version(event("went back"), "2023-01-02"),
        make_version(event("withdrawn", updated=1), "2023-01-01", "2023-01-02"),
    ]
    history = History(
        spark, str(tmp_path), make_df(spark, initial_versions, HISTORY_SCHEMA)
    )
    assert collect_tuples(loads.mend(history, NOW)) == [
        ("twice", 2, False),
        ("went back", 1, True),
    ]
    assert collect_tuples(
        history.read().filter("is_valid"), "id", "properties_updated"
    ) == [("twice", 1), ("went back", 2)]
    assert loads.mend(history, NOW).isEmpty() and history.table.head().number == 1
