"""Shared DuckDB SQL fragments for the statements in the `sql` modules.

Those statements are simple reference implementations that the tests compare the named queries
against. They refer to the dataset's tables by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from tremorlake.functions.places import (
    AFTER_COMMA,
    ALIASES,
    DIRECTION_PHRASE,
    ISLAND_PHRASE,
    REGION_PHRASE,
    SEA_PHRASE,
)
from tremorlake.schema import CONTENT_COLUMNS, EVENT_COLUMNS, EVENT_TYPES, STRING

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
TODAY = "date '2024-07-01'"
LOAD_TIME = "timestamp '2024-07-01 05:00:00'"
AS_OF_TIMESTAMP = "timestamp '2024-03-01 00:00:00'"


def listed(table: str, columns: Sequence[str] = EVENT_COLUMNS) -> str:
    return ", ".join(f"{table}.{name}" for name in columns)


def content(table: str) -> str:
    """Build SQL that combines the content columns into one row value, treating nulls and empty strings as equal."""
    fields = (
        (
            f"coalesce({table}.{name}, '')"
            if EVENT_TYPES[name] == STRING
            else f"{table}.{name}"
        )
        for name in CONTENT_COLUMNS
    )
    return f"row({', '.join(fields)})"


def regexp_extract_or_null(text: str, pattern: str) -> str:
    return f"case when regexp_matches({text}, '{pattern}') then regexp_extract({text}, '{pattern}', 1) end"


def place_origin(text: str) -> str:
    return f"case when contains({text}, ',') then {regexp_extract_or_null(f'lower({text})', AFTER_COMMA)} else lower({text}) end"


def place_rule(origin: str) -> str:
    alias_cases = " ".join(
        f"when {origin} = '{alias}' then {number}"
        for number, alias in enumerate(ALIASES, start=5)
    )
    return f"""case
        when regexp_matches({origin}, '{ISLAND_PHRASE}') then 1
        when regexp_matches({origin}, '{DIRECTION_PHRASE}') then 2
        when regexp_matches({origin}, '{SEA_PHRASE}') then 3
        when contains({origin}, 'region') then 4
        {alias_cases} else 7 end"""


def place_name(origin: str) -> str:
    alias_cases = " ".join(
        f"when {number} then '{place}'"
        for number, place in enumerate(ALIASES.values(), start=5)
    )
    return f"""case {place_rule(origin)}
        when 1 then {regexp_extract_or_null(origin, ISLAND_PHRASE)}
        when 2 then regexp_replace({origin}, '{DIRECTION_PHRASE}', '', 'g')
        when 3 then {regexp_extract_or_null(origin, SEA_PHRASE)}
        when 4 then {regexp_extract_or_null(origin, REGION_PHRASE)}
        {alias_cases} else {origin} end"""


def distance_km(left: str, right: str) -> str:
    """Build SQL for the haversine distance between two rows with `lon` and `lat` columns."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({left}.lat - {right}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * pow(sin(radians({left}.lon - {right}.lon) / 2), 2))))"""


def window_path(start: str, end: str, by_month: str) -> str:
    folder = f"case when {by_month} then strftime({start}, '%Y/%m/') else '' end"
    return (
        f"'feed/' || {folder} || 'earthquake_' || {start} || '_' || {end} || '.ndjson'"
    )
