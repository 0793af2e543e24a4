"""Validate dump rows against database constraints and assign their primary keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from rowtide.functions.logic import first_match
from rowtide.functions.numbers import zero_if_null
from rowtide.operators.constraints import (
    LENGTH,
    NOT_NULL,
    NUMBER,
    TableDump,
    find_missing_parent_keys,
)
from rowtide.operators.frames import union_with_label
from rowtide.operators.ordered import number_rows
from rowtide.operators.skew import is_broadcastable, lookup_join
from rowtide.session import materialize

LOADED = "loaded"
_VERDICT_BY_CONSTRAINT = {
    NOT_NULL: "null_value",
    LENGTH: "too_long",
    NUMBER: "bad_number",
}


class DumpStats(NamedTuple):
    """A dump's row count, null key count and maximum key (0 if it has no keys)."""

    lines: int = 0
    keyless: int = 0
    last_key: int = 0


def collect_dump_stats(dumps: Sequence[TableDump]) -> dict[str, DumpStats]:
    """Collect statistics for each dump, by table name, in a single pass over the key columns."""
    keys = union_with_label(
        {spec.name: df.select(spec.sole_key).toDF("key") for spec, df in dumps}
    )
    aggregates = count("*"), count_if(isnull("key")), zero_if_null(F.max("key"))
    stats_rows = keys.groupBy("table_name").agg(*aggregates).collect()
    stats_by_table = {name: DumpStats(*values) for name, *values in stats_rows}
    return {dump.spec.name: DumpStats() for dump in dumps} | stats_by_table


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, used as the current sequence value, or 0 if there are no keys."""
    max_key = df.agg(F.max(key)).first()[0]
    return 0 if max_key is None else max_key


def assign_serial_keys(
    df: DataFrame, key: str, stats: DumpStats | None = None
) -> DataFrame:
    """Fill null keys in line order with sequential values after the maximum existing key.

    ``assigned`` flags those rows. Rows that already have a key are not shuffled.
    """
    max_key = stats.last_key if stats else get_max_key(df, key)
    null_key_count = stats.keyless if stats else None
    assigned_rows = number_rows(
        df.where(isnull(key)), "line_no", key, max_key, null_key_count
    )
    explicit_key_rows = df.where(isnotnull(key)).withColumn("assigned", lit(False))
    return explicit_key_rows.unionByName(
        assigned_rows.withColumn("assigned", lit(True))
    )


def validate_dump_rows(
    dump: TableDump,
    parents: Mapping[str, TableDump],
    stats_by_table: Mapping[str, DumpStats],
) -> DataFrame:
    """Assign missing keys and add a ``verdict``: ``loaded`` or the row's first violation.

    Checks for ``null_value``, ``too_long`` and ``bad_number``; then ``duplicate_<column>`` if an
    earlier row that passes those checks has the same key or unique value; then ``missing_parent``
    if a foreign key has no match in ``parents``. Assigned keys are new, so never duplicates.

    Checks run on individual columns, and only the violating values are joined back to the rows.
    """
    spec = dump.spec
    stats = stats_by_table[dump.spec.name]
    checks = [
        (is_violated, _VERDICT_BY_CONSTRAINT[kind])
        for kind, is_violated in dump.breaks().items()
    ]
    valid_rows = dump.lines.where(first_match(checks).isNull())
    keyed_rows = df = assign_serial_keys(dump.lines, spec.sole_key, stats)
    for name in spec.unique_names:
        first_line_no = when(count("*") > 1, F.min("line_no")).alias(f"_first_{name}")
        df = _join_violations(
            df, valid_rows.groupBy(name).agg(first_line_no).dropna(), stats.lines // 2
        )
        checks.append((col("line_no") > col(f"_first_{name}"), f"duplicate_{name}"))
    for name, parent in (
        (column.name, parents[column.parent]) for column in spec.foreign_keys
    ):
        missing_keys = find_missing_parent_keys(dump, name, parent).toDF(
            name, f"_missing_{name}"
        )
        df = _join_violations(df, missing_keys, stats.lines)
        checks.append((isnotnull(f"_missing_{name}"), "missing_parent"))
    verdict = coalesce(first_match(checks), lit(LOADED))
    return df.select(*keyed_rows.columns, verdict.alias("verdict"))


def _join_violations(
    df: DataFrame, violations: DataFrame, max_violations: int
) -> DataFrame:
    """Left join distinct violating values, broadcasting them if possible to avoid a shuffle.

    ``max_violations`` is an upper bound on the number of values.
    """
    if not is_broadcastable(max_violations):
        violations = materialize(violations)
        max_violations = violations.count()
    join_key = violations.columns[0]
    if is_broadcastable(max_violations):
        return df.join(broadcast(violations), join_key, "left")
    return lookup_join(df, violations, join_key)
