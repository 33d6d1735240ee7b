"""Tests for history reports, reconciliation, compaction and approximate aggregations."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import (
    DataSet,
    assert_same_rows,
    at,
    parametrize_queries,
    event,
    collect_rows,
    make_version,
    drop_keys,
    write_tables,
)
from tremorlake.history import queries, sketches, sql


@parametrize_queries(
    (queries.classify_staged_rows, sql.CLASSIFY_STAGED_ROWS),
    (queries.reconcile_with_catalog, sql.RECONCILE_WITH_CATALOG),
    (queries.history_as_of, sql.HISTORY_AS_OF),
    (queries.revised_columns, sql.REVISED_COLUMNS),
    (queries.magnitude_revisions, sql.MAGNITUDE_REVISIONS),
    (queries.daily_load_activity, sql.DAILY_LOAD_ACTIVITY),
    (queries.load_lag_by_network, sql.LOAD_LAG_BY_NETWORK),
    (queries.history_audit, sql.HISTORY_AUDIT),
    (queries.compact_history, sql.COMPACT_HISTORY),
)
def test_query_matches_reference_sql(data, query, statement):
    data.check(query, statement)


def test_compaction_handles_skewed_content_key(spark, tmp_path):
    rng = random.Random(3)
    base_time = at("2024-01-01")

    def make_random_version(event_id):
        start = base_time + timedelta(seconds=30 * rng.randrange(600))
        end = start + timedelta(seconds=rng.choice([0, 30, 31, 200]))
        return make_version(
            event(event_id, mag=1.0),
            start.isoformat(),
            end.isoformat(),
            hash_value=end.second,
        )

    versions = [make_random_version("hot") for _ in range(150)] + [
        make_random_version(str(i % 20)) for i in range(300)
    ]
    open_version = make_version(
        event("hot", mag=1.0), "2024-01-01T04:00", hash_value=-1
    )
    data = DataSet(
        spark,
        write_tables(
            tmp_path, {"quake_history": [*versions, *versions[:5], open_version]}
        ),
    )
    data.check(queries.compact_history, sql.COMPACT_HISTORY)


def test_fingerprints_match_iff_content_matches(data):
    rows = collect_rows(data.run(queries.row_fingerprints))
    assert_same_rows(
        [drop_keys(row, "hash_value") for row in rows],
        data.sql(sql.FIRST_ROWS_WITH_SAME_CONTENT),
    )
    pairs = {(row["hash_value"], row["first_row_id"]) for row in rows}
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs if hash_value is not None})
        == len({first_row_id for _, first_row_id in pairs})
    )


def test_distinct_events_are_estimated_within_five_percent(data):
    estimates = {
        row["period"]: row
        for row in collect_rows(data.run(queries.approx_distinct_events))
    }
    exact_counts = {row["period"]: row for row in data.sql(sql.EXACT_DISTINCT_EVENTS)}
    assert estimates.keys() == exact_counts.keys()
    for period, row in exact_counts.items():
        assert estimates[period]["n_versions"] == row["n_versions"]
        assert abs(estimates[period]["approx_events"] - row["n_events"]) <= max(
            2, 0.05 * row["n_events"]
        )


def test_saturated_sketch_is_accurate_and_ignores_duplicates(spark):
    def estimate_distinct_events(versions_df):
        return (
            sketches.distinct_events_by_period(versions_df)
            .filter("period = 'all'")
            .first()
            .approx_events
        )

    def make_versions_df(n_partitions):
        ids_df = spark.range(200_000, numPartitions=n_partitions)
        return ids_df.selectExpr(
            "string(id) as id", "timestamp_ntz '2024-01-01' as valid_from"
        )

    assert estimate_distinct_events(make_versions_df(1)) == estimate_distinct_events(
        make_versions_df(3).union(make_versions_df(5).limit(70_000))
    )
    assert abs(estimate_distinct_events(make_versions_df(1)) - 200_000) <= 10_000


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        text for text, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert (
            exact_counts[text] >= 0.001 * total
            and abs(estimate - exact_counts[text]) <= 0.001 * total
        )


def test_sketch_includes_frequent_texts_and_excludes_rare_ones(data):
    exact_counts = {
        row["properties_place"]: row["n_rows"]
        for row in data.sql(sql.EXACT_PLACE_TEXT_COUNTS)
    }
    assert_frequency_estimates(
        dict(data.run(queries.approx_frequent_place_texts).collect()), exact_counts
    )


def test_frequent_texts_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    place_expr = """
    case when id % 500 = 0 then '' when id % 1001 = 1 then 'rare' when id % 3 = 0 then 'hot' else string(id) end
    """
    versions_df = spark.range(150_000, numPartitions=4).selectExpr(
        f"{place_expr} as properties_place"
    )
    estimates = dict(sketches.frequent_place_texts(versions_df).collect())
    assert estimates.keys() == {"", "hot"}
    assert_frequency_estimates(
        estimates, dict(versions_df.groupBy("properties_place").count().collect())
    )


def test_frequent_place_texts_is_empty_when_all_places_are_null(spark):
    versions_df = spark.range(10).selectExpr(
        "if(id < 0, 'never', null) as properties_place"
    )
    assert sketches.frequent_place_texts(versions_df).collect() == []
