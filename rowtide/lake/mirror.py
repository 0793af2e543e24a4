"""Keyed lake tables that mirror a source table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lead, lit, row_number, struct, when

from rowtide.functions.logic import is_distinct_from
from rowtide.lake.merge import merge, seed
from rowtide.lake.store import DELETED, SEQUENCE, Transaction
from rowtide.model import DELETE, SNAPSHOT_POSITION, TableSpec
from rowtide.operators.frames import union_with_label
from rowtide.operators.state import get_latest_per_key


def snapshot_to_mirror_rows(spec: TableSpec, snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to initial mirror rows, with a lower sequence than any change."""
    return snapshot.select(
        *spec.names,
        lit(None).cast("long").alias("last_lsn"),
        lit(SNAPSHOT_POSITION).alias(SEQUENCE),
        lit(False).alias(DELETED),
    )


def changes_to_mirror_rows(
    spec: TableSpec, changes: DataFrame, *group_cols: str
) -> DataFrame:
    """Convert the latest change per key and ``group_cols`` to a mirror row."""
    return get_latest_per_key(changes, [*spec.keys, *group_cols], "lsn").select(
        *spec.names,
        col("lsn").alias("last_lsn"),
        col("lsn").alias(SEQUENCE),
        (col("op") == DELETE).alias(DELETED),
        *group_cols,
    )


def seed_mirror(tx: Transaction, spec: TableSpec, snapshot: DataFrame) -> None:
    """Create the table from its snapshot if it does not exist."""
    if spec.name not in tx.tables:
        seed(tx, spec.name, snapshot_to_mirror_rows(spec, snapshot), spec.keys)


def merge_changes(tx: Transaction, spec: TableSpec, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes and return the written rows: the batch's latest change per key.

    Changes are ordered by LSN, not arrival time, so a late change never overwrites a newer one.
    """
    return merge(tx, spec.name, changes_to_mirror_rows(spec, changes), spec.keys)


def merge_and_get_changes(
    tx: Transaction, spec: TableSpec, changes: DataFrame
) -> DataFrame:
    """Merge a batch and return each changed row's ``before`` and ``after`` images (null if absent).

    Before images are read from the table because most changes do not include them. Duplicates,
    stale changes and changes to columns that are not mirrored have no effect.
    """
    existing_parts = tx.parts(spec.name)
    batch = merge_changes(tx, spec, changes)
    existing_rows = tx.stored_among(spec.name, batch.select(spec.keys), existing_parts)
    # Each part has at most one row per key, so the window partitions stay small.
    row_versions = union_with_label(
        {"stored": existing_rows, "arrived": batch}, "origin"
    )
    is_incoming = col("origin") == "arrived"
    latest_first = Window.partitionBy(spec.keys).orderBy(desc(SEQUENCE), is_incoming)
    row_image = when(~col(DELETED), struct(spec.names))
    transitions = row_versions.select(
        (is_incoming & (row_number().over(latest_first) == 1)).alias("is_newest"),
        lead(row_image).over(latest_first).alias("before"),
        row_image.alias("after"),
    )
    return transitions.where(
        col("is_newest") & is_distinct_from(transitions.before, transitions.after)
    ).drop("is_newest")
