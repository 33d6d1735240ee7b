"""Helpers for reshaping DataFrames and enforcing schemas."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten(df: DataFrame) -> DataFrame:
    """Flatten nested structs into top-level columns, named by joining each field path with '_'."""

    def iter_leaf_paths(
        schema: StructType, path: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*path, field.name))
            else:
                yield (*path, field.name)

    return df.selectExpr(
        *(
            f"{'.'.join(map(_quote_identifier, path))} as {_quote_identifier('_'.join(path))}"
            for path in iter_leaf_paths(df.schema, ())
        )
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the `schema` columns in order, casting types and filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *map(_quote_identifier, keep),
        *(
            f"cast({_quote_identifier(field.name) if field.name in existing_cols else 'null'} "
            f"as {field.dataType.simpleString()}) as {_quote_identifier(field.name)}"
            for field in schema
        ),
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    return spark.sql("values (0)").select(
        *(value.alias(name) for name, value in values.items())
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return conform_to_schema(create_single_row_df(spark).limit(0), schema)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add lazy not-null checks that fail the job when it evaluates a null in any of `columns`."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"required column {name} is null"))
            for name in columns
        }
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
