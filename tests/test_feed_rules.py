"""Test feed line parsing against Python's JSON parser. All lines, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import event, make_df, collect_rows, collect_tuples, drop_keys
from tremorlake.schema import BIGINT, COORDINATES, DOUBLE, PROPERTY_TYPES, STRING
from tremorlake.sources import feed, responses

JSON_NUMBERS = [
    "0",
    "-0",
    "3",
    "3.0",
    "3.70",
    "-0.5",
    "12e2",
    "1.5E3",
    "1e-3",
    "1e19",
    "1.7e12",
    str(2**63 - 1),
    str(2**63),
]
JSON_STRINGS = [
    '""',
    '"3"',
    '"NaN"',
    '"null"',
    '"a\\"b\\\\"',
    '"\\u00e9\\n\\u0000"',
    '"é🌋\\/"',
    '" x "',
    '"\\ud83c\\udf0b"',
]
OTHER_JSON_VALUES = [
    "null",
    "true",
    "false",
    "[]",
    "{}",
    '[1, "a", null]',
    '{"z": {"id": 1}, "a": [2.5]}',
]
CORRUPTION_TOKENS = [
    "",
    " ",
    "\t",
    "\n",
    ",",
    "}",
    "]",
    '"',
    "'",
    "\\",
    "/**/",
    "x",
    "0",
    "+",
    ".",
    "\x00",
    "\ufeff",
    "{}",
]


class TypeMismatchError(Exception):
    pass


def generate_record(rng):
    def random_value(data_type):
        matching_values = {
            STRING: JSON_STRINGS,
            DOUBLE: JSON_NUMBERS,
            BIGINT: JSON_NUMBERS[:4],
        }[data_type]
        return rng.choice(
            matching_values
            if rng.random() < 0.8
            else JSON_NUMBERS + JSON_STRINGS + OTHER_JSON_VALUES
        )

    def maybe_replace(text):
        return (
            text
            if rng.random() < 0.93
            else rng.choice(JSON_NUMBERS + JSON_STRINGS + OTHER_JSON_VALUES)
        )

    def build_object(pairs):
        members = [f'"{name}": {text}' for name, text in pairs if rng.random() < 0.95]
        return (
            "{" + rng.choice([",", " , "]).join(rng.sample(members, len(members))) + "}"
        )

    fields = rng.sample(
        [*PROPERTY_TYPES.items(), ("MAG", STRING), ("new.field", STRING), ("", STRING)],
        4,
    )
    coordinates = (
        "[" + ", ".join(random_value(DOUBLE) for _ in range(rng.randrange(5))) + "]"
    )
    record = {
        "id": random_value(STRING),
        rng.choice(
            ["type", "Id", "parts", "unreadable", "properties.mag"]
        ): random_value(STRING),
        "properties": maybe_replace(
            build_object((name, random_value(data_type)) for name, data_type in fields)
        ),
        "geometry": maybe_replace(
            build_object(
                [
                    ("type", random_value(STRING)),
                    ("coordinates", maybe_replace(coordinates)),
                ]
            )
        ),
    }
    return maybe_replace(build_object(record.items()))


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(8)

    def corrupt_line(line):
        offset = rng.choice([0, len(line), rng.randrange(len(line))])
        return (
            line[:offset]
            + rng.choice(CORRUPTION_TOKENS)
            + rng.choice(["", line[offset:], line[offset:]])
        )

    intact_lines = [generate_record(rng) for _ in range(4000)]
    return sorted(
        {
            *intact_lines,
            *(corrupt_line(line) for line in intact_lines if "\\ud83c" not in line),
        }
    )


def parsed(line, parse_float=float):
    """Parse the line as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(line, parse_float=parse_float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def require_type(value, *allowed_types):
    if value is not None and type(value) not in allowed_types:
        raise TypeMismatchError
    return value


def convert_value(value, data_type):
    if value is None or (data_type == STRING and isinstance(value, str)):
        return value
    if data_type == STRING:
        return json.dumps(value, separators=(",", ":"), default=float)
    number = require_type(value, int, Decimal)
    if data_type == BIGINT and not (
        number == int(number) and -(2**63) <= number < 2**63
    ):
        raise TypeMismatchError
    return int(number) if data_type == BIGINT else float(number)


def outcome(line):
    """Return the expected flattened row for the line, or its rejection reason."""
    record = parsed(line, Decimal)
    if record is None or record.get("id") is None:
        return "not_json" if record is None else "no_id"
    try:
        properties, geometry = (
            require_type(record.get(name), dict) or {}
            for name in ("properties", "geometry")
        )
        coordinates = [
            convert_value(value, DOUBLE)
            for value in require_type(geometry.get("coordinates"), list) or []
        ]
        values = {
            name: convert_value(properties.get(name), data_type)
            for name, data_type in PROPERTY_TYPES.items()
        }
    except TypeMismatchError:
        return "bad_type"
    type_fields = {
        "type": convert_value(record.get("type"), STRING),
        "geometry_type": convert_value(geometry.get("type"), STRING),
    }
    return (
        event(
            convert_value(record["id"], STRING),
            **values,
            **dict(zip(COORDINATES, coordinates, strict=False)),
        )
        | type_fields
    )


def normalise_numeric_strings(row):
    """Normalise scientific notation in string fields so that, for example, 1.0E19 and 1e+19 compare equal."""

    def normalise(text):
        try:
            return (
                str(float(text))
                if isinstance(text, str) and "e" in text.lower()
                else text
            )
        except ValueError:
            return text

    return (
        {name: normalise(text) for name, text in row.items()}
        if isinstance(row, dict)
        else row
    )


def test_each_line_yields_expected_row_or_rejection_reason(spark, lines):
    rows = collect_rows(
        feed.parse_lines(make_df(spark, enumerate(lines), "number int, line string"))
    )
    assert (
        len(rows) == len(lines)
        and min(Counter(row["reason"] for row in rows).values()) > 100
    )
    mismatches = {
        lines[row["number"]]: row["reason"]
        for row in rows
        if normalise_numeric_strings(
            row["reason"] or drop_keys(row, "number", "line", "reason")
        )
        != normalise_numeric_strings(outcome(lines[row["number"]]))
    }
    assert not mismatches


def test_schema_drift_counts_all_fields(spark, lines):
    present_counts, null_counts = Counter(), Counter()
    for record in filter(None, map(parsed, lines)):
        fields = [*record.items()]
        for parent in ("properties", "geometry"):
            if isinstance(record.get(parent), dict):
                fields += [
                    (f"{parent}.{name}", value)
                    for name, value in record[parent].items()
                ]
        present_counts.update({name for name, _ in fields})
        null_counts.update({name for name, value in fields if value is None})

    drift_df = feed.detect_schema_drift(
        make_df(spark, [(1, line) for line in lines], "file_id bigint, line string")
    )
    expected = sorted(
        (name, count, null_counts[name]) for name, count in present_counts.items()
    )
    assert collect_tuples(drift_df, "field", "n_present", "n_null") == expected


def test_explode_responses_preserves_records(spark, lines):
    records = [line for line in lines if parsed(line) is not None]
    response_df = make_df(
        spark,
        [(200, '{"features": [' + ",\n".join(records) + "]}")],
        "http_status int, body string",
    )
    features = collect_tuples(
        responses.explode_responses(response_df), "position", "feature"
    )
    assert [json.loads(feature) for _, feature in features] == [
        json.loads(record) for record in records
    ]
