"""Tests for layer builds, refreshes, data quality checks and publishing."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import duckdb
import pytest

from tests.support import (
    LARGE_TITLE_BYTES,
    Stop,
    assert_same_rows,
    at,
    make_large_events,
    parametrize_queries,
    event,
    make_df,
    group_rows,
    apply_batches_sequentially,
    ms,
    measure_shuffle_bytes,
    stopping_at,
    collect_tuples,
    make_version,
)
from tremorlake.layers import build, checks, queries, refresh, sql
from tremorlake.layers.build import build_models, published_mart
from tremorlake.layers.models import (
    LAYERS,
    MART,
    STAGING,
    WAREHOUSE,
    build_mart_view,
    staging_rows,
)
from tremorlake.layers.refresh import Increment, SchemaChanged, SchemaPolicy
from tremorlake.schema import DELIVERY_SCHEMA, EVENT_SCHEMA, HISTORY_SCHEMA
from tremorlake.storage import publication
from tremorlake.storage.files import HadoopFileSystem
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import TableNotFoundError

JANUARY = ms("2023-01-10")
FEBRUARY = ms("2023-02-10")
MARCH = ms("2023-03-10")
UNCHANGED_VERSION = make_version(
    event("still", time=MARCH, updated=10, mag=1.0), "2023-04-01"
)
MONTH_CHANGING_EVENT = event("moving", time=JANUARY, updated=5, mag=2.0)
FIRST_STATE = [UNCHANGED_VERSION, make_version(MONTH_CHANGING_EVENT, "2023-04-01")]
SECOND_STATE = [
    UNCHANGED_VERSION,
    make_version(MONTH_CHANGING_EVENT, "2023-04-01", "2023-04-02"),
    make_version(event("moving", time=FEBRUARY, updated=11, mag=3.0), "2023-04-02"),
    make_version(event("late", time=JANUARY, updated=10, mag=4.0), "2023-04-02"),
]
THIRD_STATE = [
    UNCHANGED_VERSION | {"is_valid": False, "valid_to": at("2023-04-03")},
    *SECOND_STATE[1:],
]


@parametrize_queries(
    (queries.build_models_full, sql.BUILD_MODELS_FULL),
    (queries.build_models_test_run, sql.BUILD_MODELS_TEST_RUN),
    (queries.staging_full_refresh, sql.STAGING_FULL_REFRESH),
    (queries.warehouse_full_refresh, sql.WAREHOUSE_FULL_REFRESH),
    (queries.daily_load_and_build, sql.DAILY_LOAD_AND_BUILD),
    (queries.correct_ranges_and_refresh, sql.CORRECT_RANGES_AND_REFRESH),
    (queries.mart_incremental_by_load_time, sql.MART_INCREMENTAL_BY_LOAD_TIME),
    (queries.upsert_month_partitions, sql.UPSERT_MONTH_PARTITIONS),
    (queries.not_null_checks, sql.NOT_NULL_CHECKS),
    (queries.duplicate_id_checks, sql.DUPLICATE_ID_CHECKS),
    (queries.layer_watermarks, sql.LAYER_WATERMARKS),
    (queries.watermark_missed_rows, sql.WATERMARK_MISSED_ROWS),
)
def test_query_matches_reference_sql(data, query, statement):
    data.check(query, statement)


def test_quality_gate_counts_duplicate_ids_and_skips_mart(data):
    stored_versions = data.sql("from quake_history")
    replayed_versions = apply_batches_sequentially(
        stored_versions,
        sorted(group_rows(data.sql("from staged_rows"), "loaded_at").items()),
    )
    expected = []
    for name, history in (("stored", stored_versions), ("replayed", replayed_versions)):
        n_duplicate_ids = sum(
            n > 1
            for n in Counter(row["id"] for row in history if row["is_valid"]).values()
        )
        mart_result = ("skipped", None) if n_duplicate_ids else ("pass", 0)
        expected += [
            *(
                (name, "staging", "not_null", column, "pass", 0)
                for column in ("id", "valid_from", "hash_value")
            ),
            (name, "warehouse", "not_null", "id", "pass", 0),
            (
                name,
                "warehouse",
                "unique",
                "id",
                "fail" if n_duplicate_ids else "pass",
                n_duplicate_ids,
            ),
            *(
                (name, "mart", check_name, "id", *mart_result)
                for check_name in ("not_null", "unique")
            ),
        ]
    assert collect_tuples(data.run(queries.model_build_gate)) == sorted(expected)


@pytest.fixture
def run(spark, tmp_path):
    return lambda versions, **options: build_models(
        make_df(spark, versions, HISTORY_SCHEMA), str(tmp_path), **options
    )


def published(result, layer=MART):
    return collect_tuples(result.tables[layer.name].read(), "id")


def test_incremental_build_moves_revised_event_and_misses_late_arrival(run):
    march_folders = [
        folder
        for folder in run(FIRST_STATE).tables["mart"].head().folders
        if folder.endswith("=2023-03-01")
    ]
    second_run = run(SECOND_STATE)
    assert collect_tuples(second_run.tables["mart"].read(), "id", "month", "mag") == [
        ("moving", 2, 3.0),
        ("still", 3, 1.0),
    ]
    assert (
        len(march_folders) == 1
        and march_folders[0] in second_run.tables["mart"].head().folders
    )

    head_commits = [table.head() for table in second_run.tables.values()]
    assert [table.head() for table in run(SECOND_STATE).tables.values()] == head_commits
    assert published(run(SECOND_STATE, full_refresh=True)) == [
        ("late",),
        ("moving",),
        ("still",),
    ]


def test_restart_recovers_from_crash_between_layers(run):
    tables = run(FIRST_STATE).tables
    with stopping_at(build, "run_checks"):
        run(SECOND_STATE)
    assert collect_tuples(tables["staging"].read(), "properties_mag") == [
        (1.0,),
        (2.0,),
    ]
    assert collect_tuples(run(SECOND_STATE).tables["mart"].read(), "id", "mag") == [
        ("moving", 3.0),
        ("still", 1.0),
    ]


def test_layer_with_null_watermark_is_rebuilt(run):
    run([make_version(event("undated", time=MARCH), "2023-04-01")], layers=[STAGING])
    assert run(SECOND_STATE, layers=[STAGING]).rows(STAGING).count() == len(
        SECOND_STATE
    )


@pytest.mark.parametrize(("stop_on_failure", "n_drafted"), [(False, 3), (True, 2)])
def test_failed_check_keeps_last_good_tables_published(
    run, caplog, stop_on_failure, n_drafted
):
    assert not run(FIRST_STATE).failed
    failed_run = run(
        [*FIRST_STATE, UNCHANGED_VERSION],
        full_refresh=True,
        stop_on_failure=stop_on_failure,
    )

    assert (
        failed_run.failed
        and "warehouse, unique test of id: fail (failures: 1)" in caplog.text
    )
    assert (
        published(failed_run, WAREHOUSE)
        == published(failed_run, MART)
        == [("moving",), ("still",)]
    )
    assert (
        len(published(failed_run, STAGING)) == 3
        and failed_run.rows(MART).count() == n_drafted
    )
    assert [check.status for check in failed_run.checks[-2:]] == (
        ["skipped"] * 2 if stop_on_failure else ["pass", "fail"]
    )


@pytest.mark.parametrize("full_refresh", [False, True])
def test_staging_not_null_failure_blocks_publishing(run, full_refresh):
    failed_run = run(
        [UNCHANGED_VERSION | {"hash_value": None}], full_refresh=full_refresh
    )
    assert [check.status for check in failed_run.checks] == ["pass", "pass", "fail"] + [
        "pass"
    ] * 4
    with pytest.raises(TableNotFoundError):
        published(failed_run)


def test_environments_and_test_runs_use_isolated_tables(run):
    prod_run = run(FIRST_STATE, environment="prod", layers=[STAGING])
    run(SECOND_STATE, environment="prod", test_run=True, layers=[STAGING])
    run(SECOND_STATE, environment="dev", layers=[STAGING])
    assert len(published(prod_run, STAGING)) == len(FIRST_STATE)


def test_schema_change_fails_or_syncs_columns_per_policy(run):
    table = run(FIRST_STATE, layers=[STAGING]).tables["staging"]
    head_before = table.head()
    changed_layer = replace(
        STAGING,
        model=lambda df: staging_rows(df)
        .drop("properties_tz")
        .selectExpr("*", "1 extra"),
    )

    with pytest.raises(
        SchemaChanged,
        match=r"properties_tz \(string in the table, absent in the model\), extra",
    ):
        run(SECOND_STATE, layers=[changed_layer])
    assert table.head() == head_before

    run(SECOND_STATE, layers=[changed_layer], policy=SchemaPolicy.SYNC_ALL_COLUMNS)
    assert "properties_tz" not in table.read().columns
    assert collect_tuples(table.read(), "id", "extra") == [
        ("moving", 1),
        ("still", None),
    ]


def test_load_time_refresh_captures_all_changes(spark, tmp_path):
    mart = refresh.standalone_mart_table(spark, str(tmp_path))
    for versions in (FIRST_STATE, SECOND_STATE, THIRD_STATE, THIRD_STATE):
        history_df = make_df(spark, versions, HISTORY_SCHEMA)
        refresh.refresh_standalone_mart(mart, history_df)
        assert_same_rows(
            mart.read().drop("written_in_run"), build_mart_view(history_df)
        )
    assert mart.head().notes == {"run": 3, "reached": "2023-04-03T00:00:00"}


def test_load_time_strategy_recovers_rows_missed_by_update_time_strategy(spark, run):
    run(FIRST_STATE, increment=Increment.LOAD_TIME)
    assert ("late",) not in published(run(SECOND_STATE))

    tables = run(THIRD_STATE, increment=Increment.LOAD_TIME).tables
    expected_df = make_df(spark, THIRD_STATE, HISTORY_SCHEMA)
    for layer in LAYERS:
        expected_df = layer.model(expected_df)
        assert_same_rows(tables[layer.name].read(), expected_df)
        assert tables[layer.name].head().notes["run"] == 2


def test_upsert_drops_emptied_partition_and_is_idempotent(spark, tmp_path):
    table = refresh.event_table(spark, str(tmp_path))
    table.overwrite(
        make_df(
            spark,
            [MONTH_CHANGING_EVENT, MONTH_CHANGING_EVENT, event("undated")],
            EVENT_SCHEMA,
        )
    )
    updates_df = make_df(
        spark, [{"row_id": 1} | event("moving", time=FEBRUARY)], DELIVERY_SCHEMA
    )
    for _ in range(2):
        refresh.upsert_events(table, updates_df)
        assert collect_tuples(table.read(), "id", "properties_time") == [
            ("moving", FEBRUARY),
            ("undated", None),
        ]
        assert len(table.head().folders) == 2


def read_mart_externally(root_dir):
    """Read the published mart with DuckDB, as an external consumer would."""
    parquet_scan = f"read_parquet('{root_dir}/dev/published/mart/**/*.parquet', hive_partitioning = true)"
    return duckdb.sql(
        f"select id, mag, month(event_month) from {parquet_scan} order by id"
    ).fetchall()


def test_external_readers_see_last_mart_that_passed_checks(spark, run, tmp_path):
    run(FIRST_STATE, run=1)
    march_files = list(
        tmp_path.glob("dev/published/mart/event_month=2023-03-01/part-*")
    )
    run(SECOND_STATE, run=2)
    assert len(march_files) == 1 and march_files[0].exists()

    assert run([*SECOND_STATE, UNCHANGED_VERSION], full_refresh=True, run=3).failed
    mart = published_mart(spark, str(tmp_path))
    assert (
        read_mart_externally(tmp_path) == [("moving", 3.0, 2), ("still", 1.0, 3)]
        and mart.edition()["run"] == 2
    )
    assert_same_rows(
        spark.read.parquet(mart.folder).drop("event_month"), mart.table.read()
    )

    run([], full_refresh=True)
    assert read_mart_externally(tmp_path) == [] and len(mart.unused_folders()) == 2


def test_full_refresh_writes_skewed_partition_without_shuffling_it(spark, tmp_path):
    events = make_large_events(2500, time=JANUARY)
    versions = [UNCHANGED_VERSION, *(make_version(row, "2023-04-01") for row in events)]
    history_df = materialize(make_df(spark, versions, HISTORY_SCHEMA).coalesce(1))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: build_models(history_df, str(tmp_path), full_refresh=True)
    )
    assert read_mart_externally(tmp_path) == sorted(
        [("still", 1.0, 3), *((row["id"], None, 1) for row in events)]
    )
    assert 0 < shuffle_bytes < len(events) * LARGE_TITLE_BYTES / 2


def test_next_run_completes_interrupted_publish(run, tmp_path, monkeypatch):
    run(FIRST_STATE)
    with stopping_at(publication, "write_partitioned"):
        run(SECOND_STATE)
    assert read_mart_externally(tmp_path) == [("moving", 2.0, 1), ("still", 1.0, 3)]

    def run_with_failing_move(source_dirs, original_move=HadoopFileSystem.move):
        def failing_move(fs, source, target):
            if target.endswith("published/mart") and any(
                source_dir in source for source_dir in source_dirs
            ):
                raise Stop
            original_move(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(HadoopFileSystem, "move", failing_move)
            run(SECOND_STATE)

    run_with_failing_move(["/incoming/"])
    assert read_mart_externally(tmp_path) == [("moving", 2.0, 1), ("still", 1.0, 3)]

    # Fail the rollback too: a killed job cannot restore the previously published version.
    run_with_failing_move(["/incoming/", "/replaced/"])
    run(SECOND_STATE)
    assert read_mart_externally(tmp_path) == [("moving", 3.0, 2), ("still", 1.0, 3)]


def test_failed_run_completes_publish_of_last_passing_run(spark, run, tmp_path):
    with stopping_at(publication, "write_partitioned"):
        run(FIRST_STATE, run=1)
    assert run([*SECOND_STATE, UNCHANGED_VERSION], full_refresh=True, run=2).failed
    assert read_mart_externally(tmp_path) == [("moving", 2.0, 1), ("still", 1.0, 3)]
    assert published_mart(spark, str(tmp_path)).edition()["run"] == 1


def test_lagging_layer_reports_its_own_watermark(spark, run, tmp_path):
    run(FIRST_STATE, layers=[STAGING, WAREHOUSE])
    run(SECOND_STATE, layers=[STAGING])
    watermarks_df = checks.watermarks(
        make_df(spark, SECOND_STATE, HISTORY_SCHEMA),
        build.get_layer_tables(spark, f"{tmp_path}/dev"),
    )
    assert collect_tuples(watermarks_df, "layer", "n_rows", "watermark") == [
        ("history", 4, at("1970-01-01T00:00:00.011")),
        ("mart", 0, None),
        ("staging", 2, at("1970-01-01T00:00:00.011")),
        ("warehouse", 2, at("1970-01-01T00:00:00.010")),
    ]
