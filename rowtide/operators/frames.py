"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, isnotnull, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def union_as_structs(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas so that one streaming query can read them all.

    Each input is packed into a struct column named after it; :func:`unpack_struct` reverses this.
    """
    return union_all(df.select(struct("*").alias(name)) for name, df in dfs.items())


def unpack_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Expand a struct into top-level columns, dropping rows where it is null."""
    return df.where(isnotnull(struct_column)).select(f"{struct_column}.*")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expressions, once
    per reference. It cannot push a filter below the generator that produces those columns.
    """
    generator_input = array(
        struct([column.alias(name) for name, column in columns.items()])
    )
    passthrough = [name for name in df.columns if name not in columns]
    # The generator input must come first. Spark tracks it by position, and drops the wrong
    # column if nested fields of an earlier column are pruned.
    return df.select(generator_input.alias("_values"), *passthrough).select(
        *passthrough, inline_outer("_values")
    )
