"""Test charts and reports on a small synthetic dataset against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import event, make_df, ms, collect_tuples, make_version
from tremorlake.dashboard import charts, lists
from tremorlake.functions.epoch import MS_PER_DAY
from tremorlake.history import reports, upkeep
from tremorlake.layers.models import build_mart_view
from tremorlake.schema import HISTORY_SCHEMA

# Date, event type, raw place, magnitude, magnitude type and depth. 1 January 1950 was a Sunday.
EVENTS = [
    ("1949-12-31", "earthquake", "Fiji", 9.0, "mw", 10.0),
    ("1950-01-01", "earthquake", "5 km N of Suva, Fiji", 5.0, "mw", 10.0),
    ("1950-01-02", "earthquake", "Fiji region", 4.0, "mw", 20.0),
    ("1950-03-05", "quarry blast", "Foo, CA", None, "ml", None),
    ("1951-01-01", "earthquake", "Fiji", 6.25, "ml", 300.0),
    ("1951-01-01", "earthquake", "Bar, CA", -0.25, "ml", None),
]


@pytest.fixture(scope="module")
def mart(spark):
    events = (
        event(
            str(index),
            time=ms(day),
            type=event_type,
            place=place,
            mag=mag,
            magType=mag_type,
            altitude=depth,
        )
        for index, (day, event_type, place, mag, mag_type, depth) in enumerate(EVENTS)
    )
    return build_mart_view(
        make_df(
            spark, [make_version(row, "2023-01-01") for row in events], HISTORY_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def history(spark):
    original_event = event("a", net="x", time=ms("2023-01-01"), updated=1, mag=4.0)
    versions = [
        make_version(original_event, "2023-01-01", "2023-01-03"),
        make_version(
            original_event | {"properties_mag": 4.5, "properties_felt": 3}, "2023-01-03"
        ),
        *[
            make_version(
                event("b", net="x", time=ms("2023-01-01"), updated=1, mag=2.0),
                "2023-01-03",
            )
        ]
        * 2,
    ]
    return make_df(spark, versions, HISTORY_SCHEMA)


def test_top_places(mart):
    assert collect_tuples(lists.top_places(mart)) == [
        (1, "fiji", 3, 2, 6.25, 0.75),
        (2, "california", 1, 0, -0.25, 0.25),
    ]


def test_monthly_trend_fills_gaps_and_computes_rolling_12_month_total(mart):
    months = collect_tuples(charts.monthly_trend(mart))
    assert months[:3] == [
        (1950, 1, 2, 4.5, 5.0, 2),
        (1950, 2, 0, None, None, 2),
        (1950, 3, 1, None, None, 3),
    ]
    assert months[11:] == [(1950, 12, 0, None, None, 3), (1951, 1, 2, 3.0, 6.25, 3)]


def test_weekday_shares(mart):
    shares = collect_tuples(charts.weekday_shares(mart))
    assert len(shares) == 14
    assert [row[1:] for row in shares if row[2]] == [
        (1, 1, 0.25),
        (2, 3, 0.75),
        (1, 1, 1.0),
    ]


def test_magnitude_stats_and_depth_bands(mart):
    assert collect_tuples(charts.magnitude_stats_by_type(mart)) == [
        ("ml", 3, 2, -0.25, 3.0, 6.25),
        ("mw", 2, 2, 4.0, 4.5, 5.0),
    ]
    assert collect_tuples(charts.magnitude_depth_bands(mart)) == [
        ("deep", 6.0, 1, 1),
        ("shallow", 4.0, 1, 2),
        ("shallow", 5.0, 1, 1),
        ("unknown", -0.5, 1, 1),
    ]


def test_strongest_events_and_year_over_year_growth(mart):
    assert collect_tuples(lists.strongest_per_year(mart, size=1), "year", "id") == [
        (1950, "1"),
        (1951, "4"),
    ]
    assert collect_tuples(
        lists.place_year_over_year(mart), "place", "year", "growth", "year_rank"
    ) == [
        ("california", 1950, None, 2),
        ("california", 1951, 1.0, 1),
        ("fiji", 1950, None, 1),
        ("fiji", 1951, 0.5, 1),
    ]


def test_column_and_magnitude_changes(history):
    changed = reports.column_changes(history).filter("n_changed > 0")
    assert collect_tuples(changed) == [
        ("properties_felt", 1, 1, 0, 1),
        ("properties_mag", 1, 0, 0, 1),
    ]
    assert collect_tuples(reports.magnitude_changes(history)) == [
        ("x", 2, 1, 3.0, 3.25, 0.25, 0.5)
    ]


def test_load_activity_lag_and_audit(history):
    expected_activity = [
        (date(2023, 1, 1), 1, 0, 1, 1),
        (date(2023, 1, 2), 0, 0, 0, 1),
        (date(2023, 1, 3), 3, 1, 1, 3),
    ]
    assert collect_tuples(reports.load_activity(history)) == expected_activity
    assert collect_tuples(reports.load_lags(history)) == [
        ("x", 2, 0, 2 * MS_PER_DAY, 2 * MS_PER_DAY)
    ]
    assert collect_tuples(upkeep.audit(history)) == [
        ("b", "many_valid", 2),
        ("b", "repeated_row", 2),
    ]
