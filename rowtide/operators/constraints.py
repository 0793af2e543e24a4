"""Validation of raw table dumps against their declared constraints.

A dump has a unique ``line_no`` and the table's columns in permissive types; see
:func:`rowtide.sources.tables.read_dump`. These functions report the invalid rows that a database
would reject.
"""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from rowtide.functions.logic import any_of
from rowtide.functions.numbers import parse_amount
from rowtide.functions.times import timestamp_ntz_lit
from rowtide.model import ColumnSpec, TableSpec
from rowtide.operators.frames import union_with_label
from rowtide.operators.skew import lookup_join

NOT_NULL = "not_null"
LENGTH = "length"
NUMBER = "number"


class ColumnConstraint(NamedTuple):
    """A single-column constraint. ``broken`` may be null when the constraint is satisfied."""

    column: str
    kind: str
    broken: Column


class TableDump(NamedTuple):
    spec: TableSpec
    lines: DataFrame

    def typed(self, name: str) -> Column:
        """Cast a column to its declared type, returning null where the cast fails."""
        target_type = self.spec.column(name).type
        source_type = self.lines.schema[name].dataType
        if isinstance(target_type, DecimalType) and isinstance(source_type, StringType):
            return parse_amount(col(name), target_type)
        return col(name).try_cast(target_type)

    def declared_columns(self, now: datetime) -> list[Column]:
        """Cast all declared columns, using defaults for missing ones and keeping explicit nulls."""

        def cast_or_default(column: ColumnSpec) -> Column:
            if column.name in self.lines.columns:
                return self.typed(column.name)
            return (timestamp_ntz_lit(now) if column.default_now else lit(None)).cast(
                column.type
            )

        return [
            cast_or_default(column).alias(column.name) for column in self.spec.columns
        ]

    def rules(self) -> Iterator[ColumnConstraint]:
        """Yield the row-level constraints. A null key is allowed because it is assigned later."""
        for column in self.spec.columns:
            name = column.name
            is_required = column.required and column.name != self.spec.sole_key
            if name not in self.lines.columns:
                if is_required and not column.default_now:
                    yield ColumnConstraint(name, NOT_NULL, lit(True))
                continue
            if is_required:
                yield ColumnConstraint(name, NOT_NULL, isnull(name))
            if column.max_length is not None:
                yield ColumnConstraint(
                    name, LENGTH, char_length(name) > column.max_length
                )
            if column.type != self.lines.schema[name].dataType:
                yield ColumnConstraint(
                    name, NUMBER, isnotnull(name) & self.typed(name).isNull()
                )

    def breaks(self) -> dict[str, Column]:
        """Map each applicable constraint kind to a predicate matching the rows that violate it."""
        rules = list(self.rules())
        kinds = [
            kind
            for kind in (NOT_NULL, LENGTH, NUMBER)
            if any(r.kind == kind for r in rules)
        ]
        return {
            kind: any_of(rule.broken for rule in rules if rule.kind == kind)
            for kind in kinds
        }


def find_column_violations(dump: TableDump) -> DataFrame:
    """Return one row per nullability, length or numeric violation, with its line and column."""
    checks = [
        struct(
            lit(rule.column).alias("column_name"),
            when(rule.broken, rule.kind).alias("violation"),
        )
        for rule in dump.rules()
    ]
    check_results = array(checks).cast(
        "array<struct<column_name: string, violation: string>>"
    )
    invalid_rows = dump.lines.where(any_of(dump.breaks().values()))
    return invalid_rows.select("line_no", inline(check_results)).where(
        isnotnull("violation")
    )


def find_unique_violations(dump: TableDump) -> DataFrame:
    """Return duplicate values in the primary key and unique columns, ignoring nulls."""

    def find_duplicates(name: str) -> DataFrame:
        value_counts = (
            dump.lines.where(isnotnull(name))
            .groupBy(col(name).alias("key_value"))
            .agg(
                count("*").alias("line_count"),
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
            )
        )
        key_string = col("key_value").cast("string")
        return value_counts.where(col("line_count") > 1).withColumn(
            "key_value", key_string
        )

    return union_with_label(
        {name: find_duplicates(name) for name in dump.spec.unique_names}, "column_name"
    )


def find_orphan_rows(dump: TableDump, foreign_key: str, parent: TableDump) -> DataFrame:
    """Return rows whose non-null foreign key has no matching primary key in ``parent``."""
    child_rows = dump.lines.select(
        "line_no", col(foreign_key).alias("missing_id")
    ).dropna()
    parent_keys = parent.lines.select(
        col(parent.spec.sole_key).alias("missing_id")
    ).distinct()
    return lookup_join(child_rows, parent_keys, "missing_id", "left_anti").select(
        "line_no", lit(foreign_key).alias("column_name"), "missing_id"
    )


def find_missing_parent_keys(
    dump: TableDump, foreign_key: str, parent: TableDump
) -> DataFrame:
    """Return foreign key values missing from ``parent``, with their reference count as ``uses``."""
    child_keys = dump.lines.select(foreign_key, lit(False).alias("_is_key"))
    parent_keys = parent.lines.select(parent.spec.sole_key, lit(True))
    orphan_count = when(~F.max("_is_key"), count("*")).alias("uses")
    return child_keys.union(parent_keys).groupBy(foreign_key).agg(orphan_count).dropna()


def count_duplicate_rows(dump: TableDump) -> DataFrame:
    """Return partial counts that sum to the number of rows sharing a key or unique value."""

    def find_duplicates(values: DataFrame) -> DataFrame:
        return values.groupBy("value").count().where(col("count") > 1)

    unique_cols = dump.spec.unique_names
    if len(unique_cols) == 1:
        return find_duplicates(
            dump.lines.select(*unique_cols).toDF("value").dropna()
        ).select("count")

    def build_grouping_key(name: str) -> Column:
        """Build a struct with only this column populated, so all columns share one shuffle."""
        fields = [
            when(lit(other == name), col(other)).alias(other) for other in unique_cols
        ]
        return when(isnotnull(name), struct(fields))

    grouping_keys = explode(
        array([build_grouping_key(name) for name in unique_cols])
    ).alias("value")
    values = dump.lines.select("line_no", grouping_keys).dropna()
    # A row with violations in several columns counts once, so per-value totals are not enough.
    duplicate_rows = (
        lookup_join(values, find_duplicates(values), "value", "left_semi")
        .select("line_no")
        .distinct()
    )
    return duplicate_rows.select(lit(1).alias("count"))
