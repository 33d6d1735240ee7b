"""Tests for fitted models, evaluated on held-out events."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DataSet,
    assert_same_rows,
    at,
    parametrize_queries,
    event,
    make_df,
    group_rows,
    haversine_km,
    ms,
    nested,
    collect_rows,
    collect_tuples,
    make_version,
    write_tables,
)
from tremorlake.functions.sql import AS_OF_TIMESTAMP
from tremorlake.history.sql import CURRENT_AT_LOOK_BACK
from tremorlake.layers import sql as layers_sql
from tremorlake.learning import (
    blasts,
    magnitudes,
    place_variants,
    queries,
    regions,
    sql,
)
from tremorlake.learning.forecast import RateModel
from tremorlake.schema import RECORD_SCHEMA
from tremorlake.seismicity.sql import LOCATED_EVENTS

ORIGIN = at("2024-01-01")


@parametrize_queries(
    (queries.fit_magnitude_frequency, sql.FIT_MAGNITUDE_FREQUENCY),
    (queries.fit_magnitude_conversion, sql.FIT_MAGNITUDE_CONVERSION),
)
def test_query_matches_its_sql(data, query, statement):
    data.check(query, statement)


def root_mean_square(values):
    return math.sqrt(fmean(value**2 for value in values))


def test_every_held_out_report_gets_a_prediction(data):
    predictions = data.run(queries.predict_reviewed_magnitude)
    assert_same_rows(
        predictions.drop("predicted_mag"), data.sql(sql.LATER_REVIEWED_REPORTS)
    )
    assert all(math.isfinite(row["predicted_mag"]) for row in collect_rows(predictions))


def test_predictions_beat_first_report_without_target_leakage(larger_data):
    history = larger_data.table("quake_history")
    predictions = magnitudes.predict_reviewed_magnitudes(history, ORIGIN)
    rows = collect_rows(predictions)
    estimate_cols = ("predicted_mag", "first_mag")
    errors = [
        root_mean_square(row[column] - row["reviewed_mag"] for row in rows)
        for column in estimate_cols
    ]
    assert errors[0] <= 0.8 * errors[1]

    is_held_out_review = F.col("id").isin([row["id"] for row in rows]) & (
        F.lower("properties_status") == "reviewed"
    )
    altered = history.withColumn(
        "properties_mag",
        F.when(is_held_out_review, 9.0).otherwise(F.col("properties_mag")),
    )
    assert_same_rows(
        magnitudes.predict_reviewed_magnitudes(altered, ORIGIN).drop("reviewed_mag"),
        predictions.drop("reviewed_mag"),
    )


def test_every_held_out_event_gets_a_blast_score(data):
    scores = data.run(queries.classify_blasts)
    assert_same_rows(scores.select("id", "label"), data.sql(sql.LATER_BLAST_LABELS))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in collect_rows(scores)
    )


def test_classifies_blasts_without_label_leakage(larger_data):
    catalog = larger_data.table("quake_catalog")
    masked_type = F.when(
        F.expr("properties.time < 1704067200000"), F.col("properties.type")
    )
    unlabelled = catalog.withColumn(
        "properties", F.col("properties").withField("type", masked_type)
    )
    predicted = dict(
        collect_tuples(blasts.score_blasts(unlabelled, ORIGIN), "id", "predicted")
    )

    labels = group_rows(larger_data.sql(sql.LATER_BLAST_LABELS), "label")
    assert (
        fmean(
            fmean(predicted[row["id"]] == label for row in labels[label])
            for label in (True, False)
        )
        >= 0.85
    )


def assert_valid_clusters(rows, locations):
    assert sorted(row["id"] for row in rows) == sorted(locations)
    centres = {
        row["cluster"]: (row["centre_longitude"], row["centre_latitude"])
        for row in rows
    }
    assert sorted(centres) == list(range(len(centres)))
    for cluster_id, members in group_rows(rows, "cluster").items():
        for row in members:
            distances = {
                other: haversine_km(locations[row["id"]], centre)
                for other, centre in centres.items()
            }
            assert row["distance_km"] == pytest.approx(distances[cluster_id], abs=1e-3)
            assert distances[cluster_id] <= min(distances.values()) + 1e-3
        points = [tuple(map(math.radians, locations[row["id"]])) for row in members]
        x, y = (
            sum(math.cos(lat) * trig_fn(lon) for lon, lat in points)
            for trig_fn in (math.cos, math.sin)
        )
        centroid = math.atan2(y, x), math.atan2(
            sum(math.sin(lat) for _, lat in points), math.hypot(x, y)
        )
        assert (
            haversine_km(tuple(map(math.degrees, centroid)), centres[cluster_id]) <= 200
        )


def test_clusters_epicentres_into_twenty_compact_regions(data):
    locations = {
        row["id"]: (row["lon"], row["lat"]) for row in data.sql(LOCATED_EVENTS)
    }
    rows = collect_rows(data.run(queries.cluster_epicentres))
    assert_valid_clusters(rows, locations)
    assert len({row["cluster"] for row in rows}) == min(
        20, len(set(locations.values()))
    )
    assert not rows or root_mean_square(row["distance_km"] for row in rows) <= 1800


def test_cluster_count_falls_back_to_distinct_location_count(spark):
    points = [
        (180.0, 0.0),
        (-180.0, 0.0),
        (10.0, 10.0),
        (10.0, 10.0),
        (10.0, 10.000001),
        (10.0, 10.000002),
    ]
    locations = {str(index): point for index, point in enumerate(points)}
    records = [
        nested(event(event_id, longitude=x, latitude=y))
        for event_id, (x, y) in locations.items()
    ]
    catalog = make_df(spark, records, RECORD_SCHEMA)
    rows = collect_rows(regions.cluster_epicentres(catalog))
    assert_valid_clusters(rows, locations)
    assert len({row["cluster"] for row in rows}) == 4


def test_forecast_tracks_recent_aftershocks_without_bias_from_old_sequence(spark):
    # Synthetic data: three background events per day per place, plus two aftershock sequences following Omori's law.
    rng = random.Random(5)
    days = {
        place: [rng.uniform(-364, 28) for _ in range(3 * 392)]
        for place in ("calm", "shaken", "shaken long ago")
    }
    quakes = [(place, day, 2.0) for place in days for day in days[place]]
    for place, onset in (("shaken", -3), ("shaken long ago", -300)):
        delays = (0.1 * (rng.random() ** -10 - 1) for _ in range(4000))
        quakes += [
            (place, onset, 7.0),
            *((place, onset + delay, 2.0) for delay in delays if delay < 400),
        ]
    mart = make_df(
        spark,
        [
            (place, ORIGIN + timedelta(days=day), mag, "earthquake")
            for place, day, mag in quakes
        ],
        "place string, time timestamp_ntz, mag double, type string",
    )

    weeks = collect_rows(RateModel().backtest(mart, mart, ORIGIN))
    assert len(weeks) == 12
    for week in weeks:
        assert abs(week["observed_events"] - week["expected_events"]) <= 4 * math.sqrt(
            week["expected_events"]
        )
        assert (week["aftershock_events"] > week["background_events"]) == (
            week["place"] == "shaken"
        )


def test_backtest_counts_all_events_and_beats_last_week_and_yearly_mean_baselines(
    larger_data,
):
    def count_earthquakes(mart_sql, start_day, end_day):
        period = f"time > {AS_OF_TIMESTAMP} + to_days({start_day}) and time <= {AS_OF_TIMESTAMP} + to_days({end_day})"
        return Counter(
            row["place"]
            for row in larger_data.sql(
                f"from ({mart_sql}) where type = 'earthquake' and {period}"
            )
        )

    weeks = collect_rows(larger_data.run(queries.backtest_event_rates))
    observed_counts = count_earthquakes(
        f"{sql.WITH_MART} from mart where place != ''", 0, 28
    )
    assert sum(week["observed_events"] for week in weeks) == observed_counts.total() > 0

    as_of_mart_sql = layers_sql.mart(layers_sql.staging(CURRENT_AT_LOOK_BACK))
    rmse = root_mean_square(
        [week["observed_events"] - week["expected_events"] for week in weeks]
    )
    for n_weeks in (1, 52):
        past_counts = count_earthquakes(as_of_mart_sql, -7 * n_weeks, 0)
        assert rmse < root_mean_square(
            [
                week["observed_events"] - past_counts[week["place"]] / n_weeks
                for week in weeks
            ]
        )


def test_forecast_ignores_late_arriving_data_and_future_timestamps(
    spark, tmp_path_factory
):
    def make_quake(place, time, loaded_at):
        return make_version(
            event(place + time, place=place, type="earthquake", time=ms(time)),
            loaded_at,
        )

    def run_forecast(query, history):
        data = DataSet(
            spark,
            write_tables(tmp_path_factory.mktemp("data"), {"quake_history": history}),
        )
        return collect_tuples(data.run(query), "place", "week_start", "expected_events")

    known = [
        make_quake("Fiji", "2024-02-01", "2024-02-02"),
        make_quake("Long Quiet", "1990-01-01", "2024-02-02"),
    ]
    expected = run_forecast(queries.forecast_event_rates, known)
    assert (
        len(expected) == 8
        and expected[0][1] == at("2024-02-02")
        and 0 < expected[-1][2] < expected[0][2]
    )
    assert (
        run_forecast(
            queries.forecast_event_rates,
            [*known, make_quake("Tonga", "2099-01-01", "2024-02-02")],
        )
        == expected
    )

    late = make_quake("Fiji", "2024-02-20", "2024-03-02")
    assert run_forecast(queries.backtest_event_rates, [*known, late]) == run_forecast(
        queries.backtest_event_rates, known
    )


def test_forecasts_are_finite_and_non_increasing(data):
    weeks_by_place = group_rows(
        collect_rows(data.run(queries.forecast_event_rates).orderBy("week")), "place"
    )
    cutoff_filter = (
        "time <= (select max(greatest(valid_from, valid_to)) from quake_history)"
    )
    earthquakes = data.sql(
        f"{sql.WITH_MART} from mart where type = 'earthquake' and place != '' and {cutoff_filter}"
    )
    assert weeks_by_place and weeks_by_place.keys() == {
        row["place"] for row in earthquakes
    }
    for weeks in weeks_by_place.values():
        expected = [week["expected_events"] for week in weeks]
        assert (
            len(expected) == 4
            and expected == sorted(expected, reverse=True)
            and 0 < expected[-1] < math.inf
        )


def test_merges_place_variants_but_not_unrelated_places_with_similar_names(spark):
    # Place name -> (event count, longitude, expected region).
    names = {
        "fiji": (9, 179.5, "fiji"),
        "fiji islands": (3, -179.5, "fiji"),
        "suva, fiji\n": (1, 178.0, "fiji"),
        "tonga": (5, -177.0, "tonga"),
        "tonga (also felt at fiji)": (1, -177.0, "tonga"),
        "fiji-tonga": (6, -179.0, "fiji"),
        "georgia": (8, 44.0, "georgia"),
        "south georgia island": (2, -36.0, "south georgia island"),
        "michoacán": (4, -102.0, "michoacán"),
        "michoacan": (2, -102.5, "michoacán"),
        "michoac": (1, -102.0, "michoacán"),
        "california": (7, -120.0, "california"),
        "ca ": (1, -121.0, "california"),
        "the sea": (2, 179.5, "the sea"),
        "nowhere": (1, None, "nowhere"),
    }
    events = [
        (name, longitude, 10.0)
        for name, (n_events, longitude, _) in names.items()
        for _ in range(n_events)
    ]
    merged = place_variants.unite_variants(
        make_df(spark, events, "place string, longitude double, latitude double")
    )
    assert dict(collect_tuples(merged, "place", "region")) == {
        name: region for name, (*_, region) in names.items()
    }


def test_keeps_similarly_named_neighbours_separate_and_matches_long_names(spark):
    # Place name -> (event count, bounding box, expected region).
    names = {
        "north carolina": (200, (-84.0, 35.0, -76.0, 36.5), "north carolina"),
        "south carolina": (150, (-83.0, 32.3, -79.0, 35.0), "south carolina"),
        "western north carolina": (20, (-84.0, 35.0, -81.5, 36.5), "north carolina"),
        "south korea": (9, (126.5, 34.5, 129.5, 38.0), "south korea"),
        "north korea": (5, (125.0, 38.0, 129.5, 41.5), "north korea"),
        "virginia": (40, (-82.0, 36.6, -76.0, 39.0), "virginia"),
        "west virginia": (10, (-82.5, 37.3, -79.0, 39.7), "west virginia"),
        "california": (900, (-123.0, 32.6, -115.0, 38.0), "california"),
        "southern california": (60, (-120.0, 32.6, -115.0, 35.0), "california"),
        "baja california, mexico": (
            80,
            (-117.0, 30.5, -114.8, 32.6),
            "baja california, mexico",
        ),
        "saint vincent and grenadines": (
            30,
            (-61.5, 12.5, -61.0, 13.4),
            "saint vincent and grenadines",
        ),
        "kingstown, saint vincent and grenadines": (
            3,
            (-61.3, 13.1, -61.2, 13.2),
            "saint vincent and grenadines",
        ),
    }
    rng = random.Random(3)
    events = [
        (name, rng.uniform(west, east), rng.uniform(south, north))
        for name, (n_events, (west, south, east, north), _) in names.items()
        for _ in range(n_events)
    ]
    merged = place_variants.unite_variants(
        make_df(spark, events, "place string, longitude double, latitude double")
    )
    assert dict(collect_tuples(merged, "place", "region")) == {
        name: region for name, (*_, region) in names.items()
    }


def test_place_merges_with_next_candidate_when_more_frequent_matches_are_too_far(spark):
    # Synthetic place name -> (event count, latitude, expected region).
    names = {
        "northern velmar": (300, 12.0, "northern velmar"),
        **{
            f"{km} km n of velmar": (200 + km, 12.0, "northern velmar")
            for km in range(20)
        },
        "southern velmar": (100, 14.0, "southern velmar"),
        "southern velmar coast": (50, 14.0, "southern velmar"),
        "ostby": (20, 14.0, "ostby"),
        "ostby, velmar": (5, 14.0, "southern velmar"),
    }
    events = [
        (name, 8.0, latitude)
        for name, (n_events, latitude, _) in names.items()
        for _ in range(n_events)
    ]
    merged = place_variants.unite_variants(
        make_df(spark, events, "place string, longitude double, latitude double")
    )
    assert dict(collect_tuples(merged, "place", "region")) == {
        name: region for name, (*_, region) in names.items()
    }


def test_every_place_belongs_to_one_region_named_after_its_most_frequent_place(data):
    rows = collect_rows(data.run(queries.merge_place_variants))
    counts = data.sql(
        f"{sql.WITH_MART} select place, count(*) as n_events from mart where place != '' group by place"
    )
    assert_same_rows(
        [{"place": row["place"], "n_events": row["n_events"]} for row in rows], counts
    )
    for region, members in group_rows(rows, "region").items():
        assert (
            max(members, key=lambda row: (row["n_events"], row["place"]))["place"]
            == region
        )
        assert {row["region_events"] for row in members} == {
            sum(row["n_events"] for row in members)
        }
