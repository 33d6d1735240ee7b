"""Event schemas: the nested records returned by the service and the flat rows used for storage."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(
    types: dict[str, DataType], comments: dict[str, str] | None = None
) -> StructType:
    """Build a schema of nullable fields in the given order, with optional column comments."""
    metadata = {
        name: {"comment": comment} for name, comment in (comments or {}).items()
    }
    return StructType(
        [
            StructField(name, dtype, metadata=metadata.get(name))
            for name, dtype in types.items()
        ]
    )


# The properties of a GeoJSON event record, in the feed's order.
PROPERTY_TYPES = {
    "mag": DOUBLE,
    "place": STRING,
    "time": BIGINT,
    "updated": BIGINT,
    "tz": STRING,
    "url": STRING,
    "detail": STRING,
    "felt": BIGINT,
    "cdi": DOUBLE,
    "mmi": DOUBLE,
    "alert": STRING,
    "status": STRING,
    "tsunami": BIGINT,
    "sig": BIGINT,
    "net": STRING,
    "code": STRING,
    "ids": STRING,
    "sources": STRING,
    "types": STRING,
    "nst": BIGINT,
    "dmin": DOUBLE,
    "rms": DOUBLE,
    "gap": DOUBLE,
    "magType": STRING,
    "type": STRING,
    "title": STRING,
}
GEOMETRY_TYPES = {"type": STRING, "coordinates": ArrayType(DOUBLE)}
COORDINATES = ("longitude", "latitude", "altitude")

RECORD_TYPES = {
    "id": STRING,
    "type": STRING,
    "properties": build_schema(PROPERTY_TYPES),
    "geometry": build_schema(GEOMETRY_TYPES),
}
EVENT_TYPES = {
    "id": STRING,
    "type": STRING,
    **{f"properties_{name}": dtype for name, dtype in PROPERTY_TYPES.items()},
    "geometry_type": STRING,
    **{f"geometry_{name}": DOUBLE for name in COORDINATES},
}
VERSION_TYPES = {
    "is_valid": BOOLEAN,
    "valid_from": TIMESTAMP_NTZ,
    "valid_to": TIMESTAMP_NTZ,
    "hash_value": BIGINT,
}
VERSION_COMMENTS = {
    "is_valid": "Whether this is a current version of the event.",
    "valid_from": "Load time at which the version was inserted, UTC.",
    "valid_to": "Load time at which it was closed, UTC; null while it is current.",
    "hash_value": "Fingerprint of the 31 content columns when it was loaded.",
}

EVENT_COLUMNS = list(EVENT_TYPES)
CONTENT_COLUMNS = EVENT_COLUMNS[1:]
VERSION_COLUMNS = list(VERSION_TYPES)
HISTORY_COLUMNS = EVENT_COLUMNS + VERSION_COLUMNS

RECORD_SCHEMA = build_schema(RECORD_TYPES)
EVENT_SCHEMA = build_schema(EVENT_TYPES)
HISTORY_SCHEMA = build_schema(EVENT_TYPES | VERSION_TYPES, VERSION_COMMENTS)
DELIVERY_SCHEMA = build_schema(
    {"row_id": BIGINT, "loaded_at": TIMESTAMP_NTZ} | EVENT_TYPES
)
