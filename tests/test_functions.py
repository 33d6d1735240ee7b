"""Edge case tests for column functions."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    event,
    make_df,
    haversine_km,
    ms,
    collect_rows,
    collect_tuples,
)
from tremorlake.functions import epoch, feed_names, geo, places
from tremorlake.functions.content import content_key, fingerprint, revision_key
from tremorlake.functions.json_text import parse_object
from tremorlake.schema import EVENT_SCHEMA

PLACE_EXAMPLES = [
    ("10 km N of Foo, CA", "ca", "california", 6),
    ("CA", "ca", "california", 6),
    ("8km SSW of Bar, Baz, Alaska", "baz, alaska", "baz, alaska", 7),
    ("south of the Fiji Islands", "south of the fiji islands", "fiji", 1),
    ("west of Macquarie Island", "west of macquarie island", "macquarie", 1),
    ("near the coast of central Chile", "near the coast of central chile", "chile", 2),
    ("off the east coast of Honshu", "off the east coast of honshu", "honshu", 2),
    ("northeast of Ñuble", "northeast of ñuble", "ñuble", 2),
    ("Ésouth of Here", "ésouth of here", "éhere", 2),
    ("near coast of Ñandu, Sea of Marmara", "sea of marmara", "marmara", 3),
    (
        "India-Bangladesh border region",
        "india-bangladesh border region",
        "india-bangladesh",
        4,
    ),
    ("Région de Tøsta region", "région de tøsta region", "sta", 4),
    ("region", "region", None, 4),
    ("1960 great chilean earthquake (valdivia earthquake)",) * 2 + ("chile", 5),
    ("a,b", None, None, 7),
    ("Foo, Ca\n", None, None, 7),
    ("Foo，Bar", "foo，bar", "foo，bar", 7),
    ("x, ", "", "", 7),
    (None, None, None, 7),
]


def normalise_origins(spark, texts):
    texts_df = make_df(spark, [(text,) for text in texts], "text string")
    origins_df = texts_df.withColumn("origin", places.place_origin(F.col("text")))
    return collect_tuples(
        origins_df.select(
            "*", places.place_name(F.col("origin")), places.place_rule(F.col("origin"))
        )
    )


def test_place_rules(spark):
    assert set(normalise_origins(spark, [text for text, *_ in PLACE_EXAMPLES])) == set(
        PLACE_EXAMPLES
    )


def test_optimised_place_rules_match_reference_implementation(spark):
    words = "of the off near sea island islands region border coast south southern bay é - x1 ( \n".split(
        " "
    )
    rng = random.Random(3)
    texts = {
        "".join(rng.choice(words) + rng.choice(["", " ", " "]) for _ in range(7))
        for _ in range(3000)
    }

    def get_expected_place(text):
        if match := re.search(places.ISLAND_PHRASE, text, re.ASCII):
            return match[1]
        if re.search(places.DIRECTION_PHRASE, text, re.ASCII):
            return re.sub(places.DIRECTION_PHRASE, "", text, flags=re.ASCII)
        if match := re.search(places.SEA_PHRASE, text, re.ASCII):
            return match[1]
        if "region" in text:
            return (match := re.search(places.REGION_PHRASE, text, re.ASCII)) and match[
                1
            ]
        return text

    assert {text: place for text, _, place, _ in normalise_origins(spark, texts)} == {
        text: get_expected_place(text) for text in texts
    }


def test_long_place_text_is_not_truncated(spark):
    assert normalise_origins(spark, ["word " * 200_000 + "(far region)"])[0][2] == "far"


def test_epoch_conversions_ignore_session_timezone_and_gregorian_cutover(spark):
    texts = [
        "1568-01-01",
        "1582-10-10T12:00",
        "1969-12-31T23:59:59.999",
        "2023-03-12T02:30:00.001",
        "2099-12-31",
    ]
    millis = F.col("millis")
    converted_df = make_df(
        spark, [(ms(text),) for text in texts], "millis bigint"
    ).select(
        epoch.millis_to_timestamp(millis),
        epoch.millis_to_date(millis),
        epoch.timestamp_to_millis(epoch.millis_to_timestamp(millis)),
    )
    assert collect_tuples(converted_df) == [
        (at(text), at(text).date(), ms(text)) for text in texts
    ]


def test_timezone_aware_parameters_are_converted_to_utc():
    assert (
        epoch.to_millis(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )
    assert epoch.to_millis(date(1969, 12, 31)) == -epoch.MS_PER_DAY


def test_content_hashes_avoid_concatenation_collisions(spark):
    distinct_events = [
        event("a"),
        event("a", net="a", code="bc"),
        event("a", net="ab", code="c"),
        event("a", cdi=1.0),
        event("a", mmi=1.0),
        event("a", felt=0),
        event("a", net=" "),
    ]
    same_as_first = [event("b"), event("a", net="")]
    hashes = collect_rows(
        make_df(spark, distinct_events + same_as_first, EVENT_SCHEMA).select(
            fingerprint().alias("short"),
            content_key().alias("wide"),
            revision_key().alias("exact"),
        )
    )
    assert [
        len({row[column] for row in hashes}) for column in ("short", "wide", "exact")
    ] == [7, 7, 9]


def test_parse_object_accepts_only_a_single_json_object(spark):
    # These synthetic inputs are intentionally invalid.
    invalid_texts = ["", "null", "[{}]", "{}{}", "{},{}", "{}]", '{},{"id":"0"}]']
    invalid_texts += ['{"a":1', "{'a':1}", '{"a":NaN}', '{"a":1,}']
    valid_texts = ["{}", ' {"a": [1, {"b": null}]}\r\n']
    texts_df = make_df(
        spark, [(text,) for text in invalid_texts + valid_texts + [None]], "text string"
    )
    parsed_df = texts_df.filter(parse_object(F.col("text")).isNotNull())
    assert sorted(row.text for row in parsed_df.collect()) == sorted(valid_texts)


def test_window_paths_round_trip(spark):
    windows_df = make_df(
        spark,
        [
            (date(1568, 1, 1), date(1950, 1, 1), False),
            (date(2023, 1, 15), date(2023, 2, 1), True),
        ],
        "start date, end date, by_month boolean",
    )
    paths_df = windows_df.select(
        feed_names.window_path(*map(F.col, windows_df.columns)).alias("path")
    )
    assert collect_tuples(
        paths_df.select("path", *feed_names.parse_window_from_path(F.col("path")))
    ) == [
        (
            "feed/2023/01/earthquake_2023-01-15_2023-02-01.ndjson",
            "2023-01-15",
            "2023-02-01",
        ),
        ("feed/earthquake_1568-01-01_1950-01-01.ndjson", "1568-01-01", "1950-01-01"),
    ]


def test_distances_match_haversine_formula(spark):
    pairs = [
        (179.9, 0.0, -179.9, 0.0),
        (0.0, 90.0, 77.0, 90.0),
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 180.0, 0.0),
    ]
    points_df = make_df(spark, pairs, "a double, b double, c double, d double")
    vector1, vector2 = (
        list(geo.unit_vector(F.col(lon), F.col(lat)).values())
        for lon, lat in ("ab", "cd")
    )
    for lon1, lat1, lon2, lat2, distance in collect_tuples(
        points_df.select(
            "*", geo.squared_chord_to_km(geo.squared_chord(vector1, vector2))
        )
    ):
        assert distance == pytest.approx(
            haversine_km((lon1, lat1), (lon2, lat2)), abs=1e-6
        )
