"""Test web service downloads using a fake URL and stubbed responses, without network access."""

from __future__ import annotations

import json
from datetime import date, datetime
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs

import pytest

from tests.support import at, event, ms, nested, collect_tuples
from tremorlake.history import loads
from tremorlake.history.store import History
from tremorlake.plans import windows
from tremorlake.sources import web
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.web import ServiceError, WebService

URL = "https://quakes.example/event/1"
JANUARY = "starttime=2023-01-15&endtime=2023-02-01"
FEBRUARY = "starttime=2023-02-01&endtime=2023-02-15"


def make_service(spark, responses):
    """Create a stub service that returns each URL's responses in order, then repeats the last one."""
    prefix = URL + "/"

    def fake_get(url):
        remaining = responses.get(url.removeprefix(prefix), [(404, None)])
        return remaining.pop(0) if len(remaining) > 1 else remaining[0]

    return WebService(spark, URL + "/", connections=2, get=fake_get)


def make_page_response(*days):
    return 200, json.dumps(
        {"features": [nested(event(day, time=ms(day))) for day in days]}, indent=1
    )


def test_month_over_row_limit_is_split_into_weeks(spark):
    responses = {
        f"count?{JANUARY}": [(503, None), (200, "20000\n")],
        f"count?{FEBRUARY}": [(200, "20001")],
        "count?starttime=2023-02-01&endtime=2023-02-08": [(200, "20001")],
        "count?starttime=2023-02-08&endtime=2023-02-15": [(204, "")],
    }
    plan = windows.plan_range(
        make_service(spark, responses), date(2023, 1, 15), date(2023, 2, 15)
    )
    assert collect_tuples(plan, "window_start", "kind", "n_events", "over_limit") == [
        (date(2023, 1, 15), "month", 20_000, False),
        (date(2023, 2, 1), "week", 20_001, True),
        (date(2023, 2, 8), "week", 0, False),
    ]


@pytest.mark.parametrize("answer", [(500, "12"), (200, "<html>"), (None, None)])
def test_planning_fails_without_valid_count(spark, answer):
    with pytest.raises(ServiceError, match="did not count 1 of"):
        windows.plan_range(
            make_service(spark, {f"count?{JANUARY}": [answer]}),
            date(2023, 1, 15),
            date(2023, 2, 1),
        )


def test_failed_window_aborts_load_and_retry_fetches_only_that_window(spark, tmp_path):
    history = History(spark, f"{tmp_path}/history")
    zone = LandingZone(spark, f"{tmp_path}/landing")

    def reload(window, response):
        responses = {
            f"count?{JANUARY}": [(200, "2")],
            f"count?{FEBRUARY}": [(200, "1")],
        }
        responses[f"query?format=geojson&{window}"] = [response]
        loads.reload_range(
            history,
            zone,
            make_service(spark, responses),
            "2023-01-15",
            "2023-02-15",
            at("2023-03-12T02:30"),
        )

    with pytest.raises(ServiceError, match="did not deliver 1 of"):
        reload(FEBRUARY, make_page_response("2023-02-02"))
    assert history.read().isEmpty()

    reload(JANUARY, make_page_response("2023-01-20", "2023-01-21"))
    assert collect_tuples(history.read(), "id", "valid_from") == [
        (day, at("2023-03-12T02:30"))
        for day in ("2023-01-20", "2023-01-21", "2023-02-02")
    ]


@pytest.mark.parametrize("failing", [False, True])
def test_week_over_row_limit_lands_atomically(spark, tmp_path, failing):
    # One event falls exactly on the week's midpoint, and three fall on consecutive milliseconds.
    times = [
        "2023-02-02",
        "2023-02-04T12:00",
        *(f"2023-02-06T01:02:03.00{n}" for n in range(3)),
        "2023-02-07",
    ]
    records = [(at(time), nested(event(time, time=ms(time)))) for time in times]

    def fake_get(url):
        query_params = parse_qs(url.partition("?")[2])
        start, end = (
            datetime.fromisoformat(query_params[name][0])
            for name in ("starttime", "endtime")
        )
        matches = [record for time, record in records if start <= time <= end]
        if "/count?" in url:
            return 200, str(len(matches))
        should_reject = len(matches) > 2 or (failing and records[0][1] in matches)
        return (
            (400, None) if should_reject else (200, json.dumps({"features": matches}))
        )

    history = History(spark, f"{tmp_path}/history")
    zone = LandingZone(spark, f"{tmp_path}/landing")
    service = WebService(spark, URL, get=fake_get, row_limit=2)
    reload_args = history, zone, service, "2023-02-01", "2023-02-08", at("2023-03-01")
    if failing:
        with pytest.raises(ServiceError, match="did not deliver 1 of"):
            loads.reload_range(*reload_args)
        assert zone.files().isEmpty()
    else:
        loads.reload_range(*reload_args)
        assert collect_tuples(history.read(), "id") == [(time,) for time in times]
        assert collect_tuples(zone.files(), "path") == [
            ("feed/2023/02/earthquake_2023-02-01_2023-02-08.ndjson",)
        ]


class FakeResponse(BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (FakeResponse("é".encode()), (200, "é")),
        (HTTPError(URL, 503, "busy", None, None), (503, None)),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(monkeypatch, outcome, answer):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_get(URL) == answer
