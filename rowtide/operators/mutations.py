"""Generate change records for bulk inserts, updates and deletes.

Results contain only the change log columns that can be derived from a statement. Pass them through
:meth:`rowtide.model.TableSpec.as_log` with a log position and timestamps to publish or merge them.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from rowtide.functions.logic import any_of
from rowtide.functions.times import timestamp_ntz_lit
from rowtide.model import CREATE, DELETE, UPDATE, TableSpec, old
from rowtide.operators.constraints import TableDump
from rowtide.operators.frames import union_all
from rowtide.operators.loading import get_max_key
from rowtide.operators.ordered import number_rows
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import get_latest_per_key
from rowtide.session import materialize


def insert_rows(existing: DataFrame, incoming: TableDump, now: datetime) -> DataFrame:
    """Generate create records for the rows of ``incoming``, which has no primary keys.

    Skips invalid rows and those whose unique value is already in ``existing`` or on an earlier
    line. The remaining rows get sequential keys in line order, and defaults for omitted values.
    """
    spec = incoming.spec
    valid_rows = incoming.lines.where(
        ~coalesce(any_of(incoming.breaks().values()), lit(False))
    )
    for name in (column.name for column in spec.values if column.unique):
        deduplicated = get_latest_per_key(
            valid_rows.where(isnotnull(name)), [name], bitwise_not("line_no")
        )
        new_rows = deduplicated.join(
            existing.select(name).distinct(), name, "left_anti"
        )
        nullable = not spec.column(name).required
        valid_rows = (
            new_rows.unionByName(valid_rows.where(isnull(name)))
            if nullable
            else new_rows
        )
    max_key = get_max_key(existing, spec.sole_key)
    keyed_dump = TableDump(
        spec, number_rows(materialize(valid_rows), "line_no", spec.sole_key, max_key)
    )
    return keyed_dump.lines.select(
        "line_no", lit(CREATE).alias("op"), *keyed_dump.declared_columns(now)
    )


def update_rows(
    df: DataFrame,
    spec: TableSpec,
    condition: Column,
    assignments: Mapping[str, Column],
    now: datetime,
) -> DataFrame:
    """Generate update records with both images for matching rows, even if no value changes."""
    unknown = sorted(set(assignments) - set(spec.value_names))
    if unknown:
        raise ValueError(f"{unknown} are not value columns of {spec.name!r}")
    changes = df.where(condition).select(
        spec.sole_key,
        lit(UPDATE).alias("op"),
        *(
            assignments.get(c.name, col(c.name)).cast(c.type).alias(c.name)
            for c in spec.values
        ),
        *_old_value_columns(spec),
    )
    return touch_updates(changes, spec, timestamp_ntz_lit(now))


def touch_updates(changes: DataFrame, spec: TableSpec, now: Column) -> DataFrame:
    """Emulate an update trigger: set the table's ``touched`` columns to ``now`` on updates only."""
    is_update = col("op") == UPDATE
    touched_names = (column.name for column in spec.columns if column.touched)
    return changes.withColumns(
        {n: when(is_update, now).otherwise(col(n)) for n in touched_names}
    )


def delete_rows(
    tables: Sequence[tuple[TableSpec, DataFrame]], condition: Column
) -> dict[str, DataFrame]:
    """Generate cascading delete records, by table name, for the first table's matching rows.

    The remaining tables must be ordered parents before children. A null condition matches nothing.
    """
    (target, df), *dependents = tables
    to_delete = {target.name: (target, df.where(condition))}
    for spec, df in dependents:
        matches = []
        for column in (c for c in spec.foreign_keys if c.parent in to_delete):
            parent_spec, parent_rows = to_delete[column.parent]
            parent_keys = parent_rows.select(
                col(parent_spec.sole_key).alias(column.name)
            )
            child_rows = df.where(isnotnull(column.name))
            matches.append(
                lookup_join(child_rows, parent_keys, column.name, "left_semi")
            )
        if matches:
            to_delete[spec.name] = (
                spec,
                union_all(matches).distinct() if matches[1:] else matches[0],
            )
    return {
        name: df.select(
            spec.sole_key, lit(DELETE).alias("op"), *_old_value_columns(spec)
        )
        for name, (spec, df) in to_delete.items()
    }


def _old_value_columns(spec: TableSpec) -> list[Column]:
    old_values = [col(name).alias(old(name)) for name in spec.value_names]
    return [lit(True).alias("has_old"), *old_values]
