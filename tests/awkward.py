"""A small synthetic data set with a high density of edge cases.

Values are sampled from short lists, so duplicates, ties and boundary values are frequent, and one
hot key accounts for a third of the versions and incoming records.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import Row, at, event, ms, nested

EDGE_CASE_PLACES = [
    *["10 km N of Foo, CA"] * 6,
    *["south of the Fiji Islands"] * 3,
    "CA",
    "8km SSW of Bar, Baz, Alaska",
    "near the coast of central Chile",
    "northeast of Ñuble",
    "ésouth of Here",
    "Sea of Okhotsk",
    "India-Bangladesh border region",
    "Région de Tøsta region",
    "1960 Great Chilean Earthquake (Valdivia Earthquake)",
    "region",
    "a,b",
    "x, ",
    "Foo, Ca\n",
    "Foo，Bar",
    "",
    None,
]
EVENT_TIMES = [
    "1567-12-31T23:59:59.999",
    "1568-01-01",
    "1582-10-10T12:00",
    "1949-12-31T23:59:59.999",
    "1950-01-01",
    "1969-12-31T23:59:59.999",
    "2022-12-31T23:00",
    "2023-03-12T02:30",
    "2023-07-15",
    "2023-10-01",
    "2023-10-31T23:59:59.999",
    "2024-01-10",
    "2024-03-10T02:30",
    "2024-05-20T18:00",
]
LOAD_TIMES = [
    "2023-01-01T05:00:00.000001",
    "2023-03-12T02:30:00.000999",
    "2023-11-05T01:30",
    "2024-02-29T23:59:30",
    "2024-03-01",
    "2024-03-01T00:00:00.000001",
    "2024-03-01T00:01",
    "2024-04-02",
]
COORDINATES = [
    (179.9, 10.0),
    (-179.9, 10.2),
    (180.0, 10.6),
    (0.0, 90.0),
    (120.0, 89.9),
    (0.0, 0.0),
    (-0.2, -0.3),
    (181.0, 5.0),
]
MAGS = [None, -0.2, 0.0, 1.5, 1.7, 2.2, 3.0, 4.0, 4.99, 5.0, 5.5, 6.0, 6.4, 7.1]
IDS = ["HOT"] * 30 + ["", "E1", "é"] + [f"e{i}" for i in range(57)]

BAD_LINES = [
    "",
    "null",
    "[]",
    '"text"',
    "<html>down</html>",
    '{"id": "cut", "properties": {"mag": 1',
    '{"id": "two"} {"id": "objects"}',
    '{"id": "tail"} x',
    "{'id': 'quotes'}",
    "{}",
    '{"ID": "case"}',
    '{"id": null, "properties": 5}',
    '{"id": "b", "properties": []}',
    '{"id": "b", "properties": {"mag": "1.5"}}',
    '{"id": "b", "properties": {"nst": 3.7}}',
    '{"id": "b", "properties": {"time": "12"}}',
    '{"id": "b", "properties": {"sig": true}}',
    '{"id": "b", "properties": {"felt": 9223372036854775808}}',
    '{"id": "b", "geometry": {"coordinates": [1, "2"]}}',
    '{"id": "b", "geometry": {"coordinates": {"x": 1}}}',
]
EDGE_CASE_VALID_LINES = [
    '{"id": "bare"}',
    ' {"id": 7, "properties": null, "geometry": null, "extra": {"deep": null}} ',
    '{"id": "n", "properties": {"nst": 3.0, "sig": 1e3, "tz": -480, "mag": 2, "Mag": "x", "felt": 9007199254740993}}',
    '{"id": "g", "type": true, "geometry": {"coordinates": [1, null, 3, 4], "crs": null}}',
]


def tables(seed: int) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    revisions_by_id = {
        event_id: _generate_revisions(rng, event_id)
        for event_id in dict.fromkeys([*IDS, "new1", "new2", "new3"])
    }
    incoming_ids = [*IDS, "new1", "new2", "new3"]

    def sample_revision() -> Row:
        return rng.choice(revisions_by_id[rng.choice(incoming_ids)])

    files = _generate_landed_files()
    return {
        "quake_history": _generate_history(rng, revisions_by_id),
        "quake_catalog": _generate_catalog(rng, revisions_by_id),
        "staged_rows": [
            {
                "row_id": row_id,
                "loaded_at": at("2024-06-01") + timedelta(days=rng.randrange(6)),
            }
            | sample_revision()
            for row_id in rng.sample(range(1000), 300)
        ],
        "landed_files": files,
        "feed_lines": [
            {"line_id": line_id, "file_id": file_id, "line": line}
            for line_id, (file_id, line) in enumerate(
                [
                    (
                        rng.choice([1, 2, 3, 4, 5, 7, 99]),
                        json.dumps(nested(sample_revision())),
                    )
                    for _ in range(250)
                ]
                + [(4, line) for line in BAD_LINES]
                + [(2, line) for line in EDGE_CASE_VALID_LINES]
            )
        ],
        "api_responses": _generate_responses(
            rng, [nested(sample_revision()) for _ in range(40)]
        ),
        "load_requests": _generate_requests(rng),
    }


def _generate_revisions(rng: random.Random, event_id: str) -> list[Row]:
    """Generate revisions of one event. The last two differ only by a null versus an empty string."""
    revisions = []
    for _ in range(3):
        longitude, latitude = rng.choice([*COORDINATES, (None, None)])
        revisions.append(
            event(
                event_id,
                mag=rng.choice(MAGS),
                place=rng.choice(EDGE_CASE_PLACES),
                time=rng.choice([None, *map(ms, EVENT_TIMES)]),
                updated=rng.choice(
                    [None, *(ms("2024-01-01") + offset_ms for offset_ms in range(4))]
                ),
                net=rng.choice(["aa", "AA", None]),
                magType=rng.choice(["ml", "ML", "ml ", "md", "md", "md", "", None]),
                type=rng.choice(["earthquake"] * 4 + ["quarry blast", None]),
                status=rng.choice(["automatic", "Reviewed", None]),
                longitude=longitude,
                latitude=latitude,
                altitude=rng.choice([None, -1.0, 69.9, 70.0, 300.0]),
            )
        )
    return [*revisions, revisions[-1] | {"properties_alert": ""}]


def _generate_history(
    rng: random.Random, revisions_by_id: dict[str, list[Row]]
) -> list[Row]:
    rows = []
    for _ in range(400):
        row, start = rng.choice(revisions_by_id[rng.choice(IDS)]), at(
            rng.choice(LOAD_TIMES)
        )
        if start > at("2024-03-01") and rng.random() < 0.4:
            row = row | {"properties_updated": ms("2024-04-01") + rng.randrange(2)}
        end_times = [end for end in map(at, LOAD_TIMES) if end >= start]
        end = rng.choice(
            [
                None,
                rng.choice(end_times),
                max(start, rng.choice(end_times) - timedelta(seconds=60)),
            ]
        )
        is_valid = (end is None) != (rng.random() < 0.05)
        hash_value = rng.getrandbits(63) - 2**62
        row = row | {
            "is_valid": is_valid,
            "valid_from": start,
            "valid_to": end,
            "hash_value": hash_value,
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _generate_catalog(
    rng: random.Random, revisions_by_id: dict[str, list[Row]]
) -> list[Row]:
    records = [
        nested(rng.choice(revisions))
        for revisions in revisions_by_id.values()
        if rng.random() < 0.9
    ]
    for i in range(500):
        longitude, latitude = rng.choice(COORDINATES)
        offset_ms = rng.choice(
            [
                0,
                0,
                0,
                0,
                1,
                16_000,
                16_001,
                21_600_000,
                86_400_000,
                604_800_000,
                2_592_000_000,
            ]
        )
        swarm_event = event(
            f"s{i}",
            mag=rng.choice(MAGS),
            place=rng.choice(EDGE_CASE_PLACES),
            time=ms("2024-05-25")
            + offset_ms
            + rng.choice([0, 0, 0, rng.randrange(4_000_000_000)]),
            updated=rng.choice([None, ms("2024-01-01"), ms("2024-06-01")]),
            net=rng.choice(["aa", "aa", "aa", "bb", "", None]),
            ids=rng.choice(
                [None, "", f",s{i + 1},", f",s{i + 1},", f",x{i // 9},, s{i},"]
            ),
            longitude=longitude - rng.choice([0, 0, rng.random()]),
            latitude=latitude - rng.choice([0, 0, rng.random()]),
        )
        records.append(nested(swarm_event))
    return [
        *records,
        {"id": "hollow", "type": None, "properties": None, "geometry": None},
        nested(event("short", time=ms("2024-07-01") - 1))
        | {"geometry": {"type": "Point", "coordinates": [1.0]}},
        nested(event("today", time=ms("2024-07-01")))
        | {"geometry": {"type": None, "coordinates": []}},
    ]


def _generate_landed_files() -> list[Row]:
    files = [
        (
            1,
            "feed/2024/05/earthquake_2024-05-01_2024-06-01.ndjson",
            "2024-06-03",
            False,
        ),
        (
            2,
            "feed/2024/05/earthquake_2024-05-01_2024-06-01.ndjson",
            "2024-06-02",
            False,
        ),
        (3, "feed/copy_9999-99-99_2024-06-01.tmp", "2024-06-02", False),
        (
            4,
            "feed/2023/10/earthquake_2023-10-01_2023-10-08.ndjson",
            "2024-06-01",
            False,
        ),
        (5, "feed/2023-01-01_2023-02-01/latest.ndjson", "2024-06-04", False),
        (
            6,
            "feed/1950/01/earthquake_1950-01-01_1950-02-01.ndjson",
            "2024-06-05",
            False,
        ),
        (7, "feed/earthquake_1500-01-01_1582-10-10.ndjson", "2023-01-01", True),
        (8, "feed/earthquake_1570-01-01_1571-01-01.ndjson", "2023-01-01", True),
        (9, "feed/earthquake_1990-01-01_1980-01-01.ndjson", "2023-01-01", True),
        (10, "feed/earthquake_2023-02-29_2023-09-01.ndjson", "2023-01-01", True),
        (11, "feed/earthquake_2023-10-08_2023-10-09.ndjson", "2023-01-01", True),
        (12, "feed/earthquake_2024-06-20_2030-01-01.ndjson", "2023-01-01", True),
    ]
    return [
        {"file_id": n, "path": path, "landed_at": at(day), "loaded": loaded}
        for n, path, day, loaded in files
    ]


def _generate_responses(rng: random.Random, records: list[Row]) -> list[Row]:
    def make_body(features: object) -> str:
        return json.dumps({"features": features}, indent=rng.choice([None, 2]))

    responses = [
        ("2024-05-01", "2024-06-01", True, 200, make_body(records[:5])),
        ("2024-05-01", "2024-06-01", False, 200, make_body(records[5:20])),
        ("2024-05-01", "2024-06-01", False, 200, make_body(records[5:20])),
        ("2024-05-01", "2024-06-01", False, 200, make_body(records[20:])[:-3]),
        ("2023-01-01", "2023-02-01", True, 200, make_body([])),
        ("2023-02-01", "2023-03-01", True, 200, make_body(records[20:]) + " trailing"),
        ("2023-02-01", "2023-03-01", True, 200, make_body("[1]")),
        ("2023-02-01", "2023-03-01", True, 200, '{"Features": []}'),
        ("2023-02-01", "2023-03-01", True, 200, None),
        ("2023-02-01", "2023-03-01", True, 503, make_body(records[:2])),
        ("2023-02-01", "2023-03-01", True, None, None),
        (
            "2023-03-01",
            "2023-04-01",
            True,
            200,
            make_body([None, 5, "a\nb", [{"id": "x"}], {"id": 7, "new": None}]),
        ),
        ("2023-04-01", "2023-05-01", True, 200, make_body(records[20:])),
    ]
    columns = ("start_date", "end_date", "split_time", "http_status", "body")
    return [
        {
            "response_id": response_id,
            "fetched_at": at("2024-07-01"),
            **dict(zip(columns, response, strict=True)),
        }
        for response_id, response in enumerate(responses)
    ]


def _generate_requests(rng: random.Random) -> list[Row]:
    requests = [
        ("2023-7-15", "2023-11-1", True),
        ("2023-07-15", "2023-11-01", None),
        ("2023-10-01", "2024-05-26", False),
        ("1582-10-05", "1582-10-14", True),
        ("1500-01-01", "1950-01-02", False),
        ("2024-01-10", "2024-01-10", True),
        ("2024-01-10", "2024-01-10", False),
        ("2024-06-01", "2024-01-01", True),
        ("2024-06-01", "2024-01-01", False),
        ("2023-02-29", "2024-07-01", True),
        (" 2023-01-01", "2024-07-01", True),
        ("2023-01-01\n", "2024-07-01", True),
        ("2023-01-01T00:00", "2024-07-01", False),
        ("0000-01-01", "2024-07-01", False),
        ("２０２３-01-01", "2024-07-01", True),
        ("2023-01-01", None, True),
    ]
    columns = ("start_date", "end_date", "split_time")
    return [
        {
            "request_id": request_id,
            "requested_at": at("2024-07-01T06:00") + timedelta(hours=rng.randrange(4)),
            **dict(zip(columns, request, strict=True)),
        }
        for request_id, request in enumerate(requests)
    ]
