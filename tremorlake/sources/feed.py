"""Parse and validate landed feed files, and detect schema drift."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from tremorlake.functions.binding import let
from tremorlake.functions.feed_names import parse_window_from_path
from tremorlake.functions.json_text import (
    is_missing_or_null,
    object_members,
    parse_object,
    sentinel_hash,
    wrap_with_sentinels,
)
from tremorlake.operators.shaping import conform_to_schema, with_column_evaluated_once
from tremorlake.operators.skew import join_on
from tremorlake.schema import (
    BIGINT,
    EVENT_SCHEMA,
    GEOMETRY_TYPES,
    PROPERTY_TYPES,
    RECORD_TYPES,
    STRING,
    build_schema,
)
from tremorlake.sources.catalog import unnest_records
from tremorlake.storage.scratch import materialize

NESTED_FIELDS = {"properties": PROPERTY_TYPES, "geometry": GEOMETRY_TYPES}
DECLARED_FIELDS = [
    *RECORD_TYPES,
    *(f"{parent}.{name}" for parent, names in NESTED_FIELDS.items() for name in names),
]

# The feed may encode an integer as 3.0, which Spark's bigint reader rejects, and a double would
# lose precision on large values. These fields are therefore read as variants and converted afterwards.
_BIGINT_PROPERTIES = [name for name, dtype in PROPERTY_TYPES.items() if dtype == BIGINT]
_RAW_RECORD_TYPES = RECORD_TYPES | {
    "properties": build_schema(
        PROPERTY_TYPES | dict.fromkeys(_BIGINT_PROPERTIES, VariantType())
    )
}
_WRAPPED_LINE_SCHEMA = build_schema(
    {"parts": ArrayType(build_schema(_RAW_RECORD_TYPES)), "unreadable": STRING}
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the 32 event columns and add a rejection `reason`, which is null for valid lines.

    The reasons are 'not_json', 'no_id' and 'bad_type'. The raw `line` is retained only for rejected lines.
    Valid lines are parsed once; only lines that yield no id are reparsed to classify the failure.
    """
    line = F.col("line")
    raw_values = [F.col("properties")[name] for name in _BIGINT_PROPERTIES]
    numbers = [F.col("numbers")[index] for index in range(len(raw_values))]
    parsed_bigints = F.zip_with(
        F.array(*raw_values), F.lit(_BIGINT_PROPERTIES), _parse_bigint
    )
    records = with_column_evaluated_once(
        _read_records(lines), "numbers", parsed_bigints
    )

    cast_failures = (
        number.isNull() & ~is_missing_or_null(value)
        for number, value in zip(numbers, raw_values, strict=True)
    )
    reason = F.when(F.col("id").isNull(), _classify_null_id(line)).when(
        reduce(or_, cast_failures), "bad_type"
    )
    validated = with_column_evaluated_once(records, "reason", reason).withColumn(
        "line", F.when(F.col("reason").isNotNull(), line)
    )

    bigint_columns = {
        f"properties_{name}": number
        for name, number in zip(_BIGINT_PROPERTIES, numbers, strict=True)
    }
    return conform_to_schema(
        unnest_records(validated).withColumns(bigint_columns),
        EVENT_SCHEMA,
        keep=[*lines.columns, "reason"],
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `parse_lines`."""
    return parsed.filter("reason is null").drop("line", "reason")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected raw lines from the output of `parse_lines`, each with its rejection reason."""
    return parsed.filter("reason is not null").drop(*EVENT_SCHEMA.names)


def validate_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add the window parsed from the file name, line counts and a `verdict` to `files` (file_id, path).

    Only 'ok' files may be loaded. The other verdicts are 'empty', 'bad_lines' and 'bad_name'.
    """
    counts = parsed.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.count("reason").alias("n_bad")
    )
    start, end = parse_window_from_path(F.col("path"))
    file_windows = files.withColumns({"window_start": start, "window_end": end})
    verdict = (
        F.when(F.col("n_lines") == 0, "empty")
        .when(F.col("n_bad") > 0, "bad_lines")
        .when(F.col("window_start").isNull(), "bad_name")
        .otherwise("ok")
    )
    return (
        file_windows.join(counts, "file_id", "left")
        .fillna(0, ["n_lines", "n_bad"])
        .withColumn("verdict", verdict)
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count the JSON lines per file in which each field, declared or not, is present, null or missing."""
    # Append a null field to each record shape to count the file's lines in the same pass.
    present_fields = F.array_append(
        F.array_distinct("fields"), F.lit(None).cast("string")
    )
    n_null = F.when(
        F.array_contains("null_fields", F.col("field")), F.col("count")
    ).otherwise(0)
    counts = materialize(
        _count_shapes(lines)
        .withColumn("field", F.explode(present_fields))
        .groupBy("file_id", "field")
        .agg(F.sum("count").alias("n_present"), F.sum(n_null).alias("n_null"))
    )

    line_counts = counts.filter("field is null").select(
        "file_id", F.col("n_present").alias("n_lines")
    )
    declared_fields = line_counts.select(
        "file_id", F.explode(F.lit(DECLARED_FIELDS)).alias("field")
    )
    report = (
        counts.filter("field is not null")
        .join(declared_fields, ["file_id", "field"], "full")
        .fillna(0)
    )
    return join_on(report, line_counts, ["file_id"]).select(
        "file_id",
        "field",
        F.col("field").isin(DECLARED_FIELDS).alias("declared"),
        "n_present",
        "n_null",
        (F.col("n_lines") - F.col("n_present")).alias("n_missing"),
    )


def _read_records(lines: DataFrame) -> DataFrame:
    """Parse each `line` into nested record columns, which are all null if it does not match the declared schema."""
    line, parts = F.col("line"), F.col("parsed.parts")
    parsed = F.from_json(
        F.concat(F.lit('{"parts":'), wrap_with_sentinels(line), F.lit("}")),
        _WRAPPED_LINE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    first_sentinel, last_sentinel = (F.get(parts, index)["id"] for index in (0, 2))
    is_parsed = (
        F.col("parsed.unreadable").isNull()
        & (first_sentinel == sentinel_hash(line))
        & (last_sentinel == first_sentinel)
    )
    record = F.inline_outer(F.when(is_parsed, F.array(F.get(parts, 1))))
    return with_column_evaluated_once(lines, "parsed", parsed).select(
        *lines.columns, record
    )


def _parse_bigint(value: Column, field: Column) -> Column:
    """Convert a variant to bigint, or null if it is not a 64-bit integer. Quoted numbers also yield null.

    Numbers with an exponent or very many digits are rounded to a double during parsing, so the
    original literal is recovered from the raw line.
    """
    text = F.when(~is_missing_or_null(value), F.to_json(value))
    double_value = text.try_cast("double")
    literals = F.regexp_extract_all(
        "line", F.concat(F.lit('"'), field, F.lit(r'"\s*:\s*(-?\d[-+.\deE]*)'))
    )
    raw_literal = F.coalesce(
        F.get(
            F.filter(
                literals, lambda literal: literal.try_cast("double") == double_value
            ),
            0,
        ),
        text,
    )
    return F.coalesce(
        text.try_cast("long"),
        F.when(double_value.isNotNull(), let(raw_literal, _parse_exact_integer)),
    )


def _parse_exact_integer(number: Column) -> Column:
    """Parse a JSON number literal as bigint, or return null if a fraction remains after applying the exponent."""
    mantissa = F.regexp_extract(number, r"[\d.]+", 0)
    exponent = F.coalesce(
        F.regexp_extract(number, "[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    last_non_zero = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    is_integer = (
        last_non_zero <= F.length(F.substring_index(mantissa, ".", 1)) + exponent
    )
    return F.when(last_non_zero == 0, 0).when(
        is_integer, number.try_cast("decimal(38)").try_cast("long")
    )


def _classify_null_id(line: Column) -> Column:
    root = parse_object(line)
    return (
        F.when(root.isNull(), "not_json")
        .when(is_missing_or_null(root["id"]), "no_id")
        .otherwise("bad_type")
    )


def _count_shapes(lines: DataFrame) -> DataFrame:
    """Count JSON objects by file and record shape (`fields` and `null_fields`).

    Most lines share a few shapes, so only the distinct shapes need to be exploded into fields.
    """
    objects = with_column_evaluated_once(
        lines.select("file_id", "line"), "top", parse_object(F.col("line"))
    )
    objects = objects.filter("top is not null")
    for parent in NESTED_FIELDS:
        objects = with_column_evaluated_once(
            objects, parent, object_members(F.col("top")[parent])
        )

    def extract_shape(map_column: str) -> Column:
        nulls = F.map_filter(map_column, lambda _, value: is_missing_or_null(value))
        return F.struct(
            F.map_keys(map_column).alias("fields"),
            F.map_keys(nulls).alias("null_fields"),
        ).alias(map_column)

    def build_field_paths(array_name: str) -> Column:
        nested_paths = (
            _add_prefix(f"{parent}.", F.col(parent)[array_name])
            for parent in NESTED_FIELDS
        )
        return F.concat(F.col("top")[array_name], *nested_paths).alias(array_name)

    shapes = objects.groupBy(
        "file_id", extract_shape("top"), *map(extract_shape, NESTED_FIELDS)
    ).count()
    return shapes.select(
        "file_id",
        "count",
        build_field_paths("fields"),
        build_field_paths("null_fields"),
    )


def _add_prefix(prefix: str, names: Column) -> Column:
    return F.coalesce(
        F.transform(names, lambda name: F.concat(F.lit(prefix), name)), F.array()
    )
