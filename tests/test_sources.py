"""Tests for API responses, landed files and feed parsing. The malformed JSON in these tests is synthetic."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    at,
    parametrize_queries,
    make_df,
    collect_rows,
    stopping_at,
    collect_tuples,
)
from tremorlake.schema import EVENT_SCHEMA
from tremorlake.sources import feed, queries, sql
from tremorlake.sources.catalog import flatten_records
from tremorlake.sources.dataset import SCHEMAS
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.responses import land_responses
from tremorlake.storage.table import Table

JANUARY_PATH = "feed/2023/01/earthquake_2023-01-01_2023-02-01.ndjson"
NOW = at("2024-07-01")


@parametrize_queries(
    (queries.flatten_catalog, sql.FLATTEN_CATALOG),
    (queries.events_in_range, sql.EVENTS_IN_RANGE),
    (queries.unusable_responses, sql.UNUSABLE_RESPONSES),
    (queries.land_feed_files, sql.LAND_FEED_FILES),
    (queries.parse_feed_lines, sql.PARSE_FEED_LINES),
    (queries.quarantine_feed_lines, sql.QUARANTINE_FEED_LINES),
    (queries.feed_file_verdicts, sql.FEED_FILE_VERDICTS),
    (queries.feed_schema_drift, sql.FEED_SCHEMA_DRIFT),
)
def test_query_matches_its_sql(data, query, statement):
    data.check(query, statement)


def test_exploded_features_equal_the_originals(data):
    unusable_ids = {row["response_id"] for row in data.sql(sql.UNUSABLE_RESPONSES)}
    originals = {
        (response["response_id"], position): feature
        for response in data.sql("from api_responses")
        if response["response_id"] not in unusable_ids
        for position, feature in enumerate(json.loads(response["body"])["features"])
    }
    exploded = collect_rows(data.run(queries.explode_feature_collections))

    assert len(exploded) == len(originals)
    for row in exploded:
        original = originals[row["response_id"], row["position"]]
        feature_id = original.get("id") if isinstance(original, dict) else None
        assert json.loads(row["feature"]) == original and "\n" not in row["feature"]
        assert row["id"] == (feature_id if isinstance(feature_id, str) else None)


def test_type_conversion_is_lossless(spark):
    properties = [
        '{"nst": 300.0, "sig": 1E2, "felt": -9223372036854775808, "time": 9007199254740993.0}',
        '{"tz": -480, "net": {"b": [1, 2.5], "a": null}, "code": 3.0, "place": "\\u00e9\\n\\ud83c\\udf0b"}',
        '{"mag": 0.30000000000000004, "gap": 12}',
        '{"time": 9.007199254740993e15, "nst": 1200e-2, "sig": 0e-999999999, "felt": -9.223372036854775808E+18}',
    ]
    lines = make_df(
        spark,
        [(f'{{"id": "a", "properties": {text}}}',) for text in properties],
        "line string",
    )
    non_null_properties = [
        {
            name.removeprefix("properties_"): value
            for name, value in row.items()
            if value is not None
        }
        for row in collect_rows(
            feed.filter_valid_rows(feed.parse_lines(lines)).drop("id")
        )
    ]
    assert non_null_properties == [
        {"nst": 300, "sig": 100, "felt": -(2**63), "time": 2**53 + 1},
        {
            "tz": "-480",
            "net": '{"b":[1,2.5],"a":null}',
            "code": "3.0",
            "place": "é\n🌋",
        },
        {"mag": 0.30000000000000004, "gap": 12.0},
        {"time": 2**53 + 1, "nst": 12, "sig": 0, "felt": -(2**63)},
    ]


def test_rejects_nonstandard_json_trailing_content_and_invalid_fields(spark):
    expected_reasons = {
        '{"id": "a", "properties": {"mag": NaN}}': "not_json",
        '{"id": "a",}': "not_json",
        '{"id": "a"}, {"id": "b"}': "not_json",
        '{"id": "a"}], "parts": [{}, {"id": "b"}': "not_json",
        '{"id": "a", "properties": {"mag": "x"}} tail': "not_json",
        '{"properties": {"mag": "x"}}': "no_id",
        '{"properties": {"mag": "NaN"}, "id": "a"}': "bad_type",
        '{"id": "a", "properties": {"mag": ""}}': "bad_type",
        '{"id": "a", "properties": {"nst": -9223372036854775809}}': "bad_type",
        '{"id": "a", "properties": {"nst": [3]}}': "bad_type",
        '{"id": "a", "properties": {"time": 1700000000000.0001}}': "bad_type",
        '{"id": "a", "properties": {"time": 9007199254740993.5}}': "bad_type",
        '{"id": "a", "properties": {"time": 9.0071992547409935e15}}': "bad_type",
        '{"id": "a", "properties": {"nst": 3.00000000000000000000000000000000000000001}}': "bad_type",
        '{"id": "a", "properties": {"nst": 1e-999999999}}': "bad_type",
        '{"id": "a", "geometry": ""}': "bad_type",
    }
    lines = make_df(spark, [(line,) for line in expected_reasons], "line string")
    assert (
        dict(collect_tuples(feed.bad_lines(feed.parse_lines(lines))))
        == expected_reasons
    )


def test_flatten_records_conforms_input_to_event_schema(spark):
    schema = "id string, extra int, properties struct<mag: int, new: string>, geometry struct<coordinates: array<float>>"
    record = {
        "id": "a",
        "extra": 1,
        "properties": {"mag": 2, "new": "x"},
        "geometry": {"coordinates": [1.5]},
    }
    flattened = flatten_records(make_df(spark, [record], schema))
    assert flattened.schema.simpleString() == EVENT_SCHEMA.simpleString()
    assert collect_tuples(
        flattened,
        "properties_mag",
        "properties_net",
        "geometry_longitude",
        "geometry_latitude",
    ) == [(2.0, None, 1.5, None)]


def make_january_response(spark, *ids, status=200):
    body = json.dumps(
        {"features": [{"id": event_id, "unknown": None} for event_id in ids]}
    )
    return make_df(
        spark,
        [(1, "2023-01-01", "2023-02-01", True, NOW, status, body)],
        SCHEMAS["api_responses"],
    )


def read_landed_ids(zone):
    """Return the ids in January's file, asserting that the landing zone and a direct Spark read agree."""
    ids = sorted(
        json.loads(row.line)["id"] for row in zone.lines(zone.files()).collect()
    )
    for folder, recursive in ((JANUARY_PATH, False), ("feed", True)):
        direct_read = zone.spark.read.json(
            f"{zone.root}/{folder}", "id string", recursiveFileLookup=recursive
        )
        assert sorted(row.id for row in direct_read.collect()) == ids
    return ids


def test_landed_window_is_skipped_unless_replace_is_set(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    outcomes = land_responses(zone, make_january_response(spark, "a", "a"), NOW)
    assert collect_tuples(outcomes, "outcome", "n_lines") == [("landed", 2)]
    part_files = (tmp_path / JANUARY_PATH).rglob("part-*")
    written = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert written == [{"id": "a", "unknown": None}] * 2

    assert collect_tuples(
        land_responses(zone, make_january_response(spark, "b"), NOW), "outcome"
    ) == [("skipped",)]
    assert read_landed_ids(zone) == ["a", "a"]

    land_responses(zone, make_january_response(spark, "b"), NOW, replace=True)
    assert read_landed_ids(zone) == ["b"]
    (replaced_folder,) = zone.unused_folders()
    assert spark.read.text(f"{replaced_folder}/{JANUARY_PATH}").count() == 2

    land_responses(zone, make_january_response(spark), NOW, replace=True)
    assert read_landed_ids(zone) == []


def test_failed_fetch_is_logged_and_writes_nothing(spark, tmp_path, caplog):
    outcomes = land_responses(
        LandingZone(spark, str(tmp_path)),
        make_january_response(spark, "a", status=503),
        NOW,
    )
    assert collect_tuples(outcomes, "outcome", "n_lines") == [("failed", 0)]
    assert (
        "1 unusable responses for 2023-01-01 to 2023-02-01: http_error" in caplog.text
    )
    assert not list(tmp_path.iterdir())


def test_uncommitted_window_remains_pending(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    with stopping_at(Table, "swap"):
        land_responses(zone, make_january_response(spark, "lost"), NOW)
    assert collect_tuples(
        land_responses(zone, make_january_response(spark, "a"), NOW), "outcome"
    ) == [("landed",)]
    assert read_landed_ids(zone) == ["a"]
    (orphaned_folder,) = zone.unused_folders()
    assert (
        "lost"
        in spark.read.text(orphaned_folder, recursiveFileLookup=True).first().value
    )


def test_interrupted_replace_keeps_old_data_or_rolls_forward(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    land_responses(zone, make_january_response(spark, "old"), NOW)
    with stopping_at(Table, "swap"):
        land_responses(zone, make_january_response(spark, "lost"), NOW, replace=True)
    assert read_landed_ids(zone) == ["old"]

    with stopping_at(LandingZone, "_put_in_place"):
        land_responses(zone, make_january_response(spark, "new"), NOW, replace=True)
    for _ in range(2):
        assert read_landed_ids(LandingZone(spark, str(tmp_path))) == ["new"]


def test_landing_accepts_only_safe_paths_under_feed_folder(spark, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/feed/feed")
    for path in ("listing", "feed/../listing", "feed/a b.ndjson"):
        files = make_df(
            spark,
            [(path, NOW, "{}")],
            "path string, landed_at timestamp_ntz, line string",
        )
        with pytest.raises(ValueError, match="not a plain path"):
            zone.land(files, files)
    land_responses(zone, make_january_response(spark, "a"), NOW)
    assert read_landed_ids(zone) == ["a"]
