"""Deduplicate incoming changes against a lake table.

Checking the table itself detects duplicates however late they arrive, without a separate, growing
state store. Each part records its LSN range, so a change outside all ranges is guaranteed to be
new. The few remaining changes are looked up with narrow range scans over files sorted by LSN.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rowtide.lake.store import Transaction
from rowtide.operators.pruning import compute_covering_ranges, in_ranges, range_bucket
from rowtide.operators.skew import broadcast_if_small
from rowtide.operators.state import get_latest_per_key


def insert_new_changes(
    tx: Transaction, name: str, changes: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Append and return the deduplicated changes that are not already in the table."""
    return append_changes(tx, name, filter_new_changes(tx, name, changes, dedup_keys))


def filter_new_changes(
    tx: Transaction, name: str, changes: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Return changes not in the table, deduplicated on ``dedup_keys`` (must include ``lsn``)."""
    # Put lsn first so that deduplication leaves the rows sorted in storage order.
    dedup_keys = sorted(dedup_keys, key=lambda column: column != "lsn")
    parts = tx.parts(name)
    deduplicated = get_latest_per_key(changes, dedup_keys, "lsn")
    if not parts:
        return deduplicated
    deduplicated = tx.stage(deduplicated)
    lsn_bounds = min(part.lsn_range[0] for part in parts), max(
        part.lsn_range[1] for part in parts
    )
    candidate_keys = deduplicated.where(col("lsn").between(*lsn_bounds)).select(
        dedup_keys
    )
    agg_exprs = F.min("lsn"), F.max("lsn"), count("*")
    bucket_stats = (
        candidate_keys.groupBy(range_bucket("lsn", *lsn_bounds))
        .agg(*agg_exprs)
        .collect()
    )
    if not (candidate_count := sum(bucket[3] for bucket in bucket_stats)):
        return deduplicated
    lsn_ranges = compute_covering_ranges(bucket[1:3] for bucket in bucket_stats)
    overlapping_parts = [
        part
        for part in parts
        if any(
            part.lsn_range[0] <= high and low <= part.lsn_range[1]
            for low, high in lsn_ranges
        )
    ]
    stored_keys = (
        tx.stored(name, overlapping_parts)
        .where(in_ranges("lsn", lsn_ranges))
        .select(dedup_keys)
    )
    duplicate_keys = stored_keys.join(
        broadcast_if_small(candidate_keys, candidate_count), dedup_keys, "left_semi"
    ).distinct()
    new_changes = deduplicated.join(
        broadcast_if_small(duplicate_keys, candidate_count), dedup_keys, "left_anti"
    )
    return new_changes.select(changes.columns)


def append_changes(tx: Transaction, name: str, changes: DataFrame) -> DataFrame:
    """Append changes with their LSN range for :func:`filter_new_changes`; return written rows."""
    tx.declare(name, changes.schema)
    parts = tx.write(name, changes.sortWithinPartitions("lsn"))
    written = tx.stored(name, parts)
    min_lsn, max_lsn = written.agg(F.min("lsn"), F.max("lsn")).first()
    if min_lsn is not None:
        tx.attach(name, [replace(part, lsn_range=[min_lsn, max_lsn]) for part in parts])
    return written
