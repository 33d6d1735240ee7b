"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the
input is parsed as the middle element of an array between two sentinels. The sentinels are derived
from the input's hash so that the input cannot contain them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions.binding import let

_OBJECT_TYPE = "map<string,variant>"


def sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def wrap_with_sentinels(text: Column) -> Column:
    """Build the JSON string `[{"id": hash}, text, {"id": hash}]`."""
    sentinel = F.concat(F.lit('{"id":"'), sentinel_hash(text), F.lit('"}'))
    return F.concat(
        F.lit("["), sentinel, F.lit(","), text, F.lit(","), sentinel, F.lit("]")
    )


def parse_object(text: Column) -> Column:
    """Parse `text` as map<string, variant>, returning null unless it is exactly one complete JSON object."""
    return _parse(text, "", _OBJECT_TYPE)


def parse_array_member(text: Column, field_name: str) -> Column:
    """Strictly parse a JSON object and return `field_name` as array<variant>, or null if there is no such array."""
    return _parse(text, f".{field_name}", "array<variant>")


def object_members(value: Column) -> Column:
    """Return a variant's members as a map, or null if it is not an object."""
    return F.try_variant_get(value, "$", _OBJECT_TYPE)


def is_missing_or_null(value: Column) -> Column:
    """Check whether a variant is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return a variant's string value, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse(text: Column, path: str, data_type: str) -> Column:
    def extract_payload(document: Column) -> Column:
        sentinel_matches = F.try_variant_get(
            document, "$[2].id", "string"
        ) == sentinel_hash(text)
        return F.when(
            sentinel_matches, F.try_variant_get(document, f"$[1]{path}", data_type)
        )

    return let(F.try_parse_json(wrap_with_sentinels(text)), extract_payload)
