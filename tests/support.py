"""Shared helpers for building test data and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.schema import (
    CONTENT_COLUMNS,
    COORDINATES,
    EVENT_COLUMNS,
    HISTORY_SCHEMA,
    PROPERTY_TYPES,
)
from tremorlake.sources.dataset import SCHEMAS, read_table

Row = dict[str, object]

LARGE_TITLE_BYTES = 1000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_data_dir(name: str) -> str:
    """Return the path of a dataset under TEST_DATA_DIR, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ms(text: str) -> int:
    return (at(text) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def event(event_id: str | None, **values: object) -> Row:
    """Build a flattened event row from unprefixed property and coordinate names."""
    prefixed = {
        f"{'geometry' if name in COORDINATES else 'properties'}_{name}": value
        for name, value in values.items()
    }
    assert set(prefixed) <= set(EVENT_COLUMNS)
    return dict.fromkeys(EVENT_COLUMNS) | {"id": event_id} | prefixed


def make_version(
    row: Row, valid_from: str, valid_to: str | None = None, hash_value: int = 0
) -> Row:
    validity = {"valid_from": at(valid_from), "valid_to": valid_to and at(valid_to)}
    return row | {"is_valid": valid_to is None, **validity, "hash_value": hash_value}


def nested(row: Row) -> Row:
    """Convert a flattened event row to the nested record format returned by the API."""
    return {
        "id": row["id"],
        "type": row["type"],
        "properties": {name: row[f"properties_{name}"] for name in PROPERTY_TYPES},
        "geometry": {
            "type": row["geometry_type"],
            "coordinates": [row[f"geometry_{name}"] for name in COORDINATES],
        },
    }


def make_df(
    spark: SparkSession, rows: Iterable[Row | tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Iterable[Row | tuple], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, tables: Mapping[str, list[Row]]) -> str:
    """Write a dataset as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in sorted(rows, key=_sort_key)]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange\b", get_query_plan(df, "simple")))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total shuffle bytes written by its actions."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def make_large_events(count: int, **values: object) -> list[Row]:
    """Build events with random titles that cannot be compressed below `LARGE_TITLE_BYTES` bytes each."""
    rng = Random(count)
    return [
        event(f"id{i}", title=rng.randbytes(LARGE_TITLE_BYTES).hex(), **values)
        for i in range(count)
    ]


def assert_same_rows(
    actual: DataFrame | list[Row], expected: DataFrame | list[Row]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a small tolerance."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} where {list(expected_row)} were expected"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_same_versions(history_df: DataFrame, expected: list[Row]) -> None:
    """Like `assert_same_rows` for a history table, except that `hash_value` only has to be non-null."""
    assert (
        history_df.schema[: len(HISTORY_SCHEMA)].simpleString()
        == HISTORY_SCHEMA.simpleString()
    )
    versions = collect_rows(history_df)
    assert all(row["hash_value"] is not None for row in versions)
    assert_same_rows(
        *(
            [drop_keys(row, "hash_value") for row in rows]
            for rows in (versions, expected)
        )
    )


def drop_keys(row: Row, *keys: str) -> Row:
    return {key: value for key, value in row.items() if key not in keys}


def group_rows(rows: Iterable[Row], key: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def apply_batches_sequentially(
    history: list[Row],
    batches: Iterable[tuple[datetime, list[Row]]],
    skip_stale: bool = False,
) -> list[Row]:
    """Apply a reference SCD Type 2 merge: close changed versions, then insert events that have no current version."""

    def normalize_content(row: Row) -> tuple:
        return tuple(None if row[name] == "" else row[name] for name in CONTENT_COLUMNS)

    def get_updated_time(row: Row) -> float:
        return (
            -math.inf
            if row["properties_updated"] is None
            else row["properties_updated"]
        )

    versions = group_rows((drop_keys(row, "hash_value") for row in history), "id")
    for load_time, batch in batches:
        for event_id, incoming_rows in group_rows(batch, "id").items():
            current_rows = [row for row in versions[event_id] if row["is_valid"]]
            if skip_stale:
                incoming_rows = [
                    max(
                        incoming_rows,
                        key=lambda row: (get_updated_time(row), row["row_id"]),
                    )
                ]
                if any(
                    get_updated_time(incoming_rows[0]) < get_updated_time(row)
                    for row in current_rows
                ):
                    continue
            for row in current_rows:
                if any(
                    normalize_content(incoming) != normalize_content(row)
                    for incoming in incoming_rows
                ):
                    row.update(is_valid=False, valid_to=load_time)
            if not any(row["is_valid"] for row in current_rows):
                validity = {"is_valid": True, "valid_from": load_time, "valid_to": None}
                versions[event_id] += [
                    {name: row[name] for name in EVENT_COLUMNS} | validity
                    for row in incoming_rows
                ]
    return [row for rows in versions.values() for row in rows]


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    """Return the great-circle distance in kilometers between two (longitude, latitude) pairs."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, method: str, raises: type[Exception] = Stop
) -> Iterator[None]:
    """Patch a method to crash on its first call, and assert that the block fails with that crash."""

    def raise_crash(*_: object, **__: object) -> None:
        raise Stop("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        raises, match="stopped for the test"
    ):
        patch.setattr(owner, method, raise_crash)
        yield


class DataSet:
    """A directory of Parquet tables that can be queried with both Spark and DuckDB."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Iterable[str] = SCHEMAS
    ):
        self.spark = spark
        self.folder = folder
        self._duck = duckdb.connect()
        for name in tables:
            self._duck.execute(f"create view {name} as from '{folder}/{name}.parquet'")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return query(self.spark, self.folder)

    def sql(self, statement: str) -> list[Row]:
        result = self._duck.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]

    def check(
        self, query: Callable[[SparkSession, str], DataFrame], statement: str
    ) -> None:
        assert_same_rows(self.run(query), self.sql(statement))


def parametrize_queries(*pairs: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over (query, statement) pairs."""
    return pytest.mark.parametrize(
        ("query", "statement"), pairs, ids=[query.__name__ for query, _ in pairs]
    )


def _sort_key(row: Row) -> tuple:
    rounded = (
        float(f"{value:.8g}") if isinstance(value, float) else value
        for value in row.values()
    )
    return tuple((value is not None, value) for value in rounded)


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected and type(actual) is type(expected)
