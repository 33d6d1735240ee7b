"""Test shared operators against brute-force results, using inputs that exercise the hot-key and dense-cell paths."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    group_rows,
    haversine_km,
    collect_rows,
    collect_tuples,
)
from tremorlake.functions.geo import AXES, unit_vector
from tremorlake.operators.graphs import connected_components, find_roots
from tremorlake.operators.ordered import with_preceding_max
from tremorlake.operators.percentiles import exact_percentiles
from tremorlake.operators.proximity import Grid, aggregate_neighbours
from tremorlake.operators.skew import (
    get_max_row_per_key,
    detect_hot_keys,
    join_on,
    repeat_rows,
)


def test_join_is_null_safe_across_numeric_key_types(spark):
    df = make_df(spark, [(1, "a"), (None, "b"), (2, "c")], "key bigint, name string")
    lookup = make_df(spark, [(1, "one"), (None, "none")], "key int, found string")
    assert collect_tuples(join_on(df, lookup, ["key"], "left")) == [
        (None, "b", "none"),
        (1, "a", "one"),
        (2, "c", None),
    ]


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, 1)],
        "id string, updated int, n int",
    )
    assert collect_tuples(get_max_row_per_key(df, ["id"], ["updated", "n"])) == [
        ("a", 1, 2),
        ("b", None, 1),
    ]


def test_rows_are_repeated_across_chunk_boundaries(spark):
    expected_counts = {"once": 1, "chunk": 10_000, "more": 20_001}
    repeated = repeat_rows(
        make_df(spark, expected_counts.items(), "name string, times bigint"), "times"
    )
    assert dict(repeated.groupBy("name").count().collect()) == expected_counts


def test_preceding_max_is_unchanged_when_hot_key_is_split_into_blocks(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, null, id % 400) as key",
        "id div 7 as position",
        "if(id div 7 % 5 = 0, null, hash(id div 7)) as value",
    )
    is_hot_key = detect_hot_keys(df, ["key"])
    values = {"before": F.col("value")}
    assert collect_tuples(df.filter(is_hot_key).select("key").distinct()) == [(None,)]
    assert detect_hot_keys(df.filter("key is not null"), ["key"]) is None

    blockwise_result = with_preceding_max(df, ["key"], ["position"], values, is_hot_key)
    assert len(blockwise_result.inputFiles()) > 1
    assert_same_rows(
        blockwise_result, with_preceding_max(df, ["key"], ["position"], values, None)
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(4)
    values = {
        None: [5],
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(200)],
        "tied": [1] * 19 + [2],
    }
    df = make_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value bigint",
    )
    assert set(
        collect_tuples(exact_percentiles(df, "key", "value", [50, 95, 100]))
    ) == {
        (
            key,
            percent,
            len(group),
            sorted(group)[math.ceil(percent * len(group) / 100) - 1],
        )
        for key, group in values.items()
        for percent in (50, 95, 100)
    }


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 200)]
    edges = make_df(
        spark, [*chain, *star, (300, 301), (301, 300), (400, 400)], "a bigint, b bigint"
    )
    components = group_rows(collect_rows(connected_components(edges)), "component")
    members = sorted(
        sorted(row["node"] for row in rows) for rows in components.values()
    )
    assert members == [list(range(61)), list(range(100, 200)), [300, 301], [400]]


def test_finds_roots_of_deep_and_wide_trees(spark):
    edges = [(n + 1, n) for n in range(20)] + [(n, 100) for n in range(101, 110)]
    roots = find_roots(make_df(spark, edges, "node int, parent int"))
    assert collect_tuples(roots) == [(n, 0, n) for n in range(1, 21)] + [
        (n, 100, 1) for n in range(101, 110)
    ]


@pytest.mark.parametrize("latest_per", [None, "id"])
def test_neighbour_aggregation_matches_brute_force_in_dense_cells(spark, latest_per):
    rng = random.Random(6)
    points = [
        (179.8 + rng.gauss(0, 0.5) - 360 * rng.randrange(2), 60 + rng.gauss(0, 0.3))
        for _ in range(500)
    ]
    points = [point for point in points if abs(point[0]) <= 180]
    quakes = [
        (*rng.choice(points), rng.randrange(-300, 300), rng.randrange(40) / 10)
        for _ in range(700)
    ]
    quakes = [
        (event_id, *quake) for event_id, quake in enumerate(quakes + quakes[:1] * 100)
    ]
    events = make_df(
        spark, quakes, "id int, lon double, lat double, time bigint, mag double"
    )
    events = events.withColumns(
        {
            **unit_vector(F.col("lon"), F.col("lat")),
            "n": F.lit(1),
            "latest": F.col("time"),
        }
    )
    probes = events.selectExpr(
        "id",
        *AXES,
        "time - 200 as time_from",
        "time as time_to",
        "mag - 2 as mag_above",
        "mag + 1 as mag_below",
    )

    aggregations = {"n": F.sum, "latest": F.max}
    actual = aggregate_neighbours(
        probes,
        events,
        aggregations,
        40,
        Grid(80, 200),
        latest_per,
        crowded_cell_events=3,
    )
    actual = actual.groupBy("id").agg(
        F.sum("n").alias("n"), F.max("latest").alias("latest")
    )

    pairs = [
        (event_id, other_time)
        for event_id, *point, time, mag in quakes
        for _, *other_point, other_time, other_mag in quakes
        if time - 200 <= other_time <= time
        and mag - 2 < other_mag < mag + 1
        and haversine_km(point, other_point) <= 40
    ]
    assert dict(collect_tuples(actual, "id", "latest")) == dict(sorted(pairs))
    assert latest_per or dict(collect_tuples(actual, "id", "n")) == Counter(
        event_id for event_id, _ in pairs
    )
