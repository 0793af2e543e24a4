"""Merge-on-read for lake tables, with write cost proportional to batch size, not table size.

A batch of changes touches keys across the whole table, so copy-on-write would rewrite nearly every
file each time. Instead, a merge only appends the batch. Readers resolve the latest row per key,
and small parts are compacted as they accumulate. Files are sorted by key and large parts are
range-partitioned by key, so looking up a batch's keys scans little data.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rowtide.lake.store import DELETED, SEQUENCE, Part, Transaction
from rowtide.operators.state import get_latest_per_key

# Compact a table's small parts into one once the table has this many parts.
MAX_PARTS = 12


def seed(tx: Transaction, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Create a keyed table from rows in the format :func:`merge` expects; return written rows."""
    tx.declare(name, rows.schema, key)
    tx.attach(name, _write_deduplicated(tx, name, rows))
    return tx.stored(name)


def merge(
    tx: Transaction,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    settled: bool = True,
) -> DataFrame:
    """Append rows with ``_sequence`` and ``_deleted`` to a keyed table; return the written rows.

    The highest sequence wins for each key, so merges are idempotent and order-independent.
    ``settled`` indicates that ``rows`` has no duplicate keys.
    """
    existing_parts = tx.declare(name, rows.schema, key).parts
    if len(existing_parts) >= MAX_PARTS:
        compact_keyed_table(tx, name, _select_parts_to_compact(existing_parts))
    new_parts = tx.write(name, rows.sortWithinPartitions(*key))
    tx.attach(name, [replace(part, settled=settled) for part in new_parts])
    return tx.stored(name, new_parts)


def upsert(
    tx: Transaction,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    deleted: Column | None = None,
    retract: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``rows`` (one per key), deleting keys whose row matches the ``deleted`` condition.

    Keys in ``retract`` are also deleted unless they appear in ``rows``. Intended for derived tables
    with last-write-wins semantics. Call at most once per table per transaction. Returns the
    written rows.
    """

    def with_merge_columns(
        df: DataFrame, sequence: int, is_deleted: Column
    ) -> DataFrame:
        return df.withColumns(
            {SEQUENCE: lit(sequence).cast("long"), DELETED: is_deleted}
        )

    changes = with_merge_columns(
        rows, 2 * tx.number + 1, lit(False) if deleted is None else deleted
    )
    if retract is not None:
        tombstones = with_merge_columns(retract.select(*key), 2 * tx.number, lit(True))
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    return merge(tx, name, changes, key, settled=retract is None)


def compact_keyed_table(
    tx: Transaction, name: str, parts: Sequence[Part] | None = None
) -> None:
    """Compact ``parts`` of a keyed table (default: all) into a single part with one row per key."""
    table = tx.table(name)
    parts = table.parts if parts is None else parts
    tx.attach(
        name, _write_deduplicated(tx, name, tx.stored(name, parts)), instead_of=parts
    )


def _write_deduplicated(tx: Transaction, name: str, rows: DataFrame) -> list[Part]:
    key = tx.table(name).key
    sorted_rows = get_latest_per_key(
        rows.repartitionByRange(*key), key, SEQUENCE
    ).sortWithinPartitions(*key)
    return [replace(part, settled=True) for part in tx.write(name, sorted_rows)]


def _select_parts_to_compact(parts: Sequence[Part]) -> list[Part]:
    """Exclude parts larger than all smaller parts combined, to limit write amplification."""
    candidates = sorted(parts, key=lambda part: part.size)
    while len(candidates) > 2 and candidates[-1].size > sum(
        part.size for part in candidates[:-1]
    ):
        candidates.pop()
    return candidates
