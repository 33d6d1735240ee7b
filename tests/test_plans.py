"""Tests for download planning."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_rows,
    parametrize_queries,
    event,
    make_df,
    ms,
    nested,
    collect_tuples,
)
from tremorlake.plans import halving, queries, sql, windows
from tremorlake.schema import RECORD_SCHEMA
from tremorlake.sources.service import StoredCatalog


@parametrize_queries(
    (queries.plan_backfill_windows, sql.PLAN_BACKFILL_WINDOWS),
    (queries.plan_catch_up, sql.PLAN_CATCH_UP),
    (queries.plan_requested_ranges, sql.PLAN_REQUESTED_RANGES),
    (queries.pending_windows, sql.PENDING_WINDOWS),
    (queries.landing_gaps, sql.LANDING_GAPS),
    (queries.split_windows_to_limit, sql.SPLIT_WINDOWS_TO_LIMIT),
)
def test_query_matches_its_sql(data, query, statement):
    data.check(query, statement)


@pytest.mark.parametrize(
    ("start", "end", "by_month", "n_events", "cuts"),
    [
        ("01-15", "02-15", True, 10_000, ["01-15", "02-01", "02-15"]),
        ("01-15", "02-15", False, 50_000, ["01-15", "02-15"]),
        ("01-01", "02-01", True, 20_000, ["01-01", "02-01"]),
        (
            "01-01",
            "02-01",
            True,
            20_001,
            ["01-01", "01-08", "01-15", "01-22", "01-29", "02-01"],
        ),
        ("01-18", "02-02", True, 20_001, ["01-18", "01-25", "02-01", "02-02"]),
        ("01-20", "01-20", True, 1, []),
        ("03-01", "01-01", True, 1, []),
    ],
)
def test_splits_range_by_month_and_oversized_months_by_week(
    spark, start, end, by_month, n_events, cuts
):
    def parse_date(month_day):
        return date.fromisoformat(f"2023-{month_day}")

    catalog = StoredCatalog(
        spark.range(n_events).selectExpr(
            f"struct({ms('2023-01-20')} as time) as properties"
        )
    )
    plan = windows.plan_range(catalog, parse_date(start), parse_date(end), by_month)
    assert collect_tuples(plan, "window_start", "window_end") == list(
        pairwise(map(parse_date, cuts))
    )


def test_bisection_stops_at_one_millisecond_regardless_of_levels_per_pass(spark):
    times = [ms("1969-12-31T12:34:56.789")] * 3 + [
        ms("1969-12-31T12:34:56.790"),
        ms("1969-12-31"),
    ]
    catalog = make_df(
        spark,
        [nested(event(str(n), time=time)) for n, time in enumerate(times)],
        RECORD_SCHEMA,
    )
    plan = windows.plan_range(
        StoredCatalog(catalog), date(1969, 12, 31), date(1970, 1, 1), row_limits=[2]
    )

    bisected = halving.bisect_oversized_windows(plan, catalog)
    spans = collect_tuples(bisected, "start_ms", "end_ms", "n_events")
    assert all(earlier[1] == later[0] for earlier, later in pairwise(spans))
    assert [span for span in spans if span[2] > 2] == [(times[0], times[0] + 1, 3)]
    assert_same_rows(
        halving.bisect_oversized_windows(plan, catalog, halvings_per_pass=14), bisected
    )
