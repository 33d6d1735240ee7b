"""Helpers for adding computed columns that are evaluated exactly once per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.functions.names import unique_temp_names

# Maximum input size per batch function call. A single row may exceed it.
_CHUNK_BYTES = 4 * 2**20

BatchFunction = Callable[..., Sequence]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive `struct` expression as top-level columns.

    The struct is wrapped in a generator so that Catalyst cannot inline it into each downstream filter.
    """
    (struct_col,) = unique_temp_names(df.columns, "packed")
    return _flatten_struct(
        df.withColumn(struct_col, F.explode(F.array(struct))), struct_col
    )


def with_python_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns declared in `output_ddl` using an Arrow UDF. Only `inputs` leave the JVM.

    `make_batch_fn` runs once per task. It returns a function that takes one Arrow array per input
    and returns one sequence per output field.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in _pieces(batch):
                results = zip(batch_fn(*chunk.flatten()), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF again.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    (struct_col,) = unique_temp_names(df.columns, "packed")
    input_struct = F.struct(
        *(expr.alias(f"input_{i}") for i, expr in enumerate(inputs))
    )
    return _flatten_struct(df.withColumn(struct_col, udf(input_struct)), struct_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def _pieces(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > _CHUNK_BYTES:
        yield from _pieces(batch[: len(batch) // 2])
        yield from _pieces(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
