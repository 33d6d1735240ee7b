"""Normalisation of free-text places such as '12 km NW of Town, Region' to region names."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the phrases that surround a region name in the feed, matched against lowercase text.
AFTER_COMMA = r",\s([^\n]*)\z"
ISLAND_PHRASE = r"of (?:the )?(\w+ ?\w+) island"
DIRECTION_PHRASE = (
    r"(off|near)?\s?(the)?\s?"
    r"\b(bay|coast|central|south|north|east|west|southeast|southwest|northwest|northeast|southeastern)"
    r"( coast)? of\s?"
    r"\b(south|north|west|east|southern|northern|western|eastern|central|southeastern)?\s?"
)
SEA_PHRASE = r"sea of (\w+)"
REGION_PHRASE = r"([\w\s-]+?)(?: border)?\sregion"

# Exact-match aliases for region names.
ALIASES = {
    "1960 great chilean earthquake (valdivia earthquake)": "chile",
    "ca": "california",
}

# Before Java 19, \b treats accented letters as word characters although \w does not.
_ASCII_BOUNDARY = r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))"
# The leftmost region match always starts at the beginning of a run of these characters. Anchoring it
# there avoids a retry at every later position, which is quadratic on long strings.
_WORD_RUN_START = r"(?<![\w\s-])"


class _Rule(NamedTuple):
    fits: Column
    place: Column


def place_origin(text: Column) -> Column:
    """Return the lowercased text after the first comma and space, or all of it if there is no comma."""
    lowered = F.lower(text)
    return F.when(
        text.contains(","), _regexp_extract_or_null(lowered, AFTER_COMMA)
    ).otherwise(lowered)


def place_name(origin: Column) -> Column:
    """Extract the region from a `place_origin` using the first matching rule, falling back to `origin`."""
    return _first_match([(rule.fits, rule.place) for rule in _rules(origin)], origin)


def place_rule(origin: Column) -> Column:
    """Return the 1-based number of the rule that `place_name` applies. The highest number means no match."""
    branches = [
        (rule.fits, F.lit(number))
        for number, rule in enumerate(_rules(origin), start=1)
    ]
    return _first_match(branches, F.lit(len(branches) + 1)).cast("long")


def count_place_rules() -> int:
    """Return the number of rules including the fallback, which is the maximum value of `place_rule`."""
    return len(_rules(F.lit(""))) + 1


def _rules(origin: Column) -> list[_Rule]:
    # Run a cheap substring check first so that most values skip regex evaluation.
    direction = DIRECTION_PHRASE.replace(r"\b", _ASCII_BOUNDARY)
    return [
        _Rule(
            origin.contains(" island") & origin.rlike(ISLAND_PHRASE),
            _regexp_extract_or_null(origin, ISLAND_PHRASE),
        ),
        _Rule(
            origin.contains(" of") & origin.rlike(direction),
            F.regexp_replace(origin, direction, ""),
        ),
        _Rule(
            origin.contains("sea of ") & origin.rlike(SEA_PHRASE),
            _regexp_extract_or_null(origin, SEA_PHRASE),
        ),
        _Rule(
            origin.contains("region"),
            _regexp_extract_or_null(origin, _WORD_RUN_START + REGION_PHRASE),
        ),
        *(_Rule(origin == alias, F.lit(place)) for alias, place in ALIASES.items()),
    ]


def _first_match(branches: list[tuple[Column, Column]], default: Column) -> Column:
    case_expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match, or null if there is none (regexp_extract returns an empty string)."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
