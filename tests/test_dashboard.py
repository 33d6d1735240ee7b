"""Tests for the dashboard's list, chart and map queries."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    at,
    parametrize_queries,
    group_rows,
    collect_rows,
)
from tremorlake.dashboard import maps, queries, sql
from tremorlake.dashboard.lists import EventFilter


@parametrize_queries(
    (queries.current_mart, sql.CURRENT_MART),
    (queries.normalise_places, sql.NORMALISE_PLACES),
    (queries.place_rule_coverage, sql.PLACE_RULE_COVERAGE),
    (queries.dash_filter, sql.DASH_FILTER),
    (queries.dash_filter_stored_mart, sql.DASH_FILTER),
    (queries.dash_top_places, sql.DASH_TOP_PLACES),
    (queries.dash_strongest_per_year, sql.DASH_STRONGEST_PER_YEAR),
    (queries.dash_place_year_change, sql.DASH_PLACE_YEAR_CHANGE),
    (queries.dash_monthly_trend, sql.DASH_MONTHLY_TREND),
    (queries.dash_weekday, sql.DASH_WEEKDAY),
    (queries.dash_magnitude_types, sql.DASH_MAGNITUDE_TYPES),
    (queries.dash_magnitude_depth_bands, sql.DASH_MAGNITUDE_DEPTH_BANDS),
    (queries.dash_filter_totals, sql.DASH_FILTER_TOTALS),
    (queries.dash_activity_spikes, sql.DASH_ACTIVITY_SPIKES),
    (queries.dash_map_cells, sql.DASH_MAP_CELLS),
)
def test_query_matches_reference_sql(data, query, statement):
    data.check(query, statement)


@pytest.mark.parametrize(
    ("wanted", "condition"),
    [
        (EventFilter(), "true"),
        (EventFilter(places=[]), "false"),
        (EventFilter(min_mag=0), "mag >= 0"),
        (EventFilter(mag_types=["ml "], max_mag=5), "mag_type = 'ml ' and mag <= 5"),
        (EventFilter(end=at("2023-10-01T00:00:00.000001")), "time <= '2023-10-01'"),
        (
            EventFilter(start=at("2023-10-01T02:00+02:00"), places=["fiji"]),
            "time >= '2023-10-01' and place = 'fiji'",
        ),
    ],
)
def test_each_filter_is_optional(awkward_data, wanted, condition):
    expected = awkward_data.sql(f"{sql.WITH_MART} from mart where {condition}")
    assert_same_rows(wanted.on_history(awkward_data.table("quake_history")), expected)


def test_quantile_rank_error_is_within_one_percent(data):
    magnitudes_by_place = dict(
        tuple(row.values()) for row in data.sql(sql.MAGNITUDES_BY_PLACE)
    )
    estimates = group_rows(
        collect_rows(data.run(queries.approx_magnitude_quantiles).orderBy("percent")),
        "place",
    )
    assert estimates.keys() == magnitudes_by_place.keys()
    for place, rows in estimates.items():
        magnitudes = magnitudes_by_place[place]
        assert [row["percent"] for row in rows] == [50, 90, 99]
        assert rows[0]["mag"] <= rows[1]["mag"] <= rows[2]["mag"]
        for row in rows:
            assert row["n_events"] == len(magnitudes) and row["mag"] in magnitudes
            assert 100 * bisect_right(magnitudes, row["mag"]) >= (
                row["percent"] - 1
            ) * len(magnitudes)
            assert 100 * bisect_left(magnitudes, row["mag"]) <= (
                row["percent"] + 1
            ) * len(magnitudes)


def test_sample_is_subset_of_mart_and_includes_all_high_magnitude_events(data):
    events = Counter(tuple(row.values()) for row in data.sql(sql.EVENTS_WITH_STRATA))
    sample = Counter(
        tuple(row.values())
        for row in collect_rows(data.run(queries.sample_events_for_map))
    )
    assert all(events[point] == count for point, count in sample.items())
    assert all(point in sample for point in events if point[-1] == 1)


def test_sample_has_expected_size_and_is_stable_when_events_are_added(spark):
    def collect_sample(n_events):
        mart_df = spark.range(n_events).selectExpr(
            "string(id) as id",
            "id as time",
            "0 as latitude",
            "0 as longitude",
            "if(id % 2 = 0, 4, null) as mag",
        )
        return {
            (int(row.id), row.weight) for row in maps.sample_points(mart_df).collect()
        }

    points = collect_sample(100_000)
    for weight, sample_size in Counter(weight for _, weight in points).items():
        assert abs(sample_size - 50_000 / weight) <= 5 * math.sqrt(50_000 / weight)
    assert collect_sample(30_000) == {point for point in points if point[0] < 30_000}
