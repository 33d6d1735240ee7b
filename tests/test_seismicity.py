"""Test duplicate detection, aftershocks and seismic zones against brute-force, all-pairs SQL."""

from __future__ import annotations

import random
from itertools import combinations

from tests.support import (
    parametrize_queries,
    event,
    make_df,
    haversine_km,
    nested,
    collect_tuples,
)
from tremorlake.schema import RECORD_SCHEMA
from tremorlake.seismicity import aftershocks, duplicates, queries, sql
from tremorlake.seismicity.epicentres import extract_epicentres
from tremorlake.session import defaults


@parametrize_queries(
    (queries.near_duplicate_events, sql.NEAR_DUPLICATE_EVENTS),
    (queries.event_alias_groups, sql.EVENT_ALIAS_GROUPS),
    (queries.aftershock_counts, sql.AFTERSHOCK_COUNTS),
    (queries.aftershock_families, sql.AFTERSHOCK_FAMILIES),
    (queries.main_shock_trend, sql.MAIN_SHOCK_TREND),
    (queries.quake_prone_zones, sql.QUAKE_PRONE_ZONES),
)
def test_query_matches_its_sql(data, query, statement):
    data.check(query, statement)


def make_catalog(spark, reports):
    """Build a catalog from (network, time, longitude, latitude) tuples, assigning sequential ids."""
    fields = ("net", "time", "longitude", "latitude")
    events = (
        event(f"{n:04}", **dict(zip(fields, report, strict=True)))
        for n, report in enumerate(reports)
    )
    return make_df(spark, map(nested, events), RECORD_SCHEMA)


def test_dense_cell_on_antimeridian_yields_each_near_duplicate_pair_once(spark):
    rng = random.Random(1)
    reports = [
        (
            rng.choice("abc"),
            rng.randrange(70) * 1000,
            rng.uniform(359, 361) % 360 - 180,
            rng.uniform(9, 11),
        )
        for _ in range(400)
    ]
    expected = [
        (f"{a:04}", f"{b:04}")
        for (a, left), (b, right) in combinations(enumerate(reports), 2)
        if left[0] != right[0]
        and abs(left[1] - right[1]) <= 16_000
        and haversine_km(left[2:], right[2:]) <= 100
    ]
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            collect_tuples(
                duplicates.find_near_duplicates(make_catalog(spark, reports)),
                "id_a",
                "id_b",
            )
            == expected
        )


def test_separate_swarms_in_same_cell_yield_no_candidate_pairs(spark):
    swarms = [("a", 0, 0.5), ("b", 0, 1.5), ("c", 17_000, 0.5)]
    reports = [
        (net, start + n, longitude + n / 10_000, 0.5)
        for net, start, longitude in swarms
        for n in range(100)
    ]
    assert duplicates.generate_candidate_pairs(
        extract_epicentres(make_catalog(spark, reports), "net", "time"), 16_000, 100.0
    ).isEmpty()


def test_long_aftershock_chain_resolves_to_root_event(spark):
    shocks = [
        event(f"{n:03}", time=n, mag=9 - n / 100, longitude=180.0, latitude=0.0)
        for n in range(40)
    ]
    families = aftershocks.build_aftershock_families(
        make_df(spark, map(nested, shocks), RECORD_SCHEMA)
    )
    assert collect_tuples(families, "id", "root_id", "generation") == [
        (f"{n:03}", "000", n) for n in range(40)
    ]


def test_main_shock_and_aftershock_counts_sum_to_total_since_1950(data):
    events_sql = "from quake_catalog where year(epoch_ms(properties.time)) >= 1950"
    aftershock_rows = data.sql(
        f"{events_sql} and id in (select id from ({sql.AFTERSHOCK_FAMILIES}) where generation > 0)"
    )
    n_main_shocks = sum(
        n_events
        for (n_events,) in collect_tuples(
            data.run(queries.main_shock_trend), "n_events"
        )
    )
    assert n_main_shocks + len(aftershock_rows) == len(data.sql(events_sql))
