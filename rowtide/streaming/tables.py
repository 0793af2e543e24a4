"""Incrementally maintain table mirrors and their grouped totals from a change stream.

Each job seeds its tables from the snapshot on its first run only. Changes are ordered by LSN, so
duplicates, arrival order and batch boundaries never affect the result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, isnotnull, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from rowtide.lake import Lake, Transaction
from rowtide.lake.catalog import CatalogMirror
from rowtide.lake.mirror import merge_changes, merge_and_get_changes, seed_mirror
from rowtide.lake.totals import add_to_totals
from rowtide.model import TableHistory
from rowtide.operators.state import to_weighted_deltas
from rowtide.streaming.runner import write_transactional_batches, start

TOTALS, LEADERS = "totals", "leaders"


def maintain_mirror(
    table: TableHistory, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Mirror the source table to a lake table of the same name, adding ``last_lsn``."""
    spec = table.spec

    def seed(tx: Transaction) -> None:
        seed_mirror(tx, spec, table.snapshot)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        merge_changes(tx, spec, batch)

    changes = table.log.select("lsn", "op", *spec.names)
    return write_transactional_batches(
        changes, lake, f"a mirror of {spec.name}", process_batch, continuous, seed=seed
    )


def maintain_catalog_mirror(
    table: TableHistory, name: str, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Like :func:`maintain_mirror`, but write to table ``name`` in a catalog supporting MERGE."""
    mirror = CatalogMirror(name, table.spec)
    mirror.seed(table.snapshot)
    changes = table.log.select("lsn", "op", *table.spec.names)
    writer = changes.writeStream.foreachBatch(lambda batch, _: mirror.merge(batch))
    return start(writer, checkpoint, continuous)


def maintain_totals(
    table: TableHistory,
    lake: Lake,
    group_col: str,
    amount_col: str,
    continuous: bool = False,
    on_update: Callable[[Transaction], None] | None = None,
) -> StreamingQuery:
    """Maintain ``totals``: the ``row_count`` and ``total`` of the current rows per ``group_col``.

    Each batch applies only its deltas and writes only the affected groups. ``on_update`` can
    derive further results from the updated totals within the same commit.
    """
    spec = table.spec.only(group_col, amount_col)

    def apply_deltas(tx: Transaction, deltas: DataFrame) -> None:
        add_to_totals(tx, TOTALS, deltas, group_col, col(amount_col))
        if on_update:
            on_update(tx)

    def seed(tx: Transaction) -> None:
        seed_mirror(tx, spec, table.snapshot)
        apply_deltas(tx, table.snapshot.withColumn("weight", lit(1)))

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        apply_deltas(tx, to_weighted_deltas(merge_and_get_changes(tx, spec, batch)))

    changes = table.log.select("lsn", "op", *spec.names)
    job_name = f"totals of {spec.name}.{amount_col} by {group_col}"
    return write_transactional_batches(
        changes, lake, job_name, process_batch, continuous, seed=seed
    )


def maintain_top_groups(
    table: TableHistory,
    lake: Lake,
    group_col: str,
    amount_col: str,
    top_n: int,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain ``leaders``: the ``top_n`` non-null groups by total, with their rank in ``place``.

    Totals are stored for all groups, so when one drops out of the top N the next replaces it,
    regardless of when it was last updated.
    """
    sort_keys = [desc("total"), asc(group_col)]

    def find_candidate_groups(tx: Transaction) -> DataFrame | None:
        """Return groups at or above the previous top N's lowest current total, or None for all."""
        if LEADERS not in tx.tables or not tx.table(TOTALS).is_large:
            return None
        previous_top = tx.read(TOTALS, among=tx.read(LEADERS).select(group_col))
        remaining_count, min_total = previous_top.agg(
            count("*"), F.min("total")
        ).first()
        if remaining_count < top_n:
            return None
        return tx.stage(
            tx.stored(TOTALS).where(col("total") >= min_total).select(group_col)
        )

    def write_top_groups(tx: Transaction) -> None:
        totals = tx.read(TOTALS, among=find_candidate_groups(tx))
        top_groups = totals.where(isnotnull(group_col)).orderBy(sort_keys).limit(top_n)
        rank = row_number().over(Window.orderBy(sort_keys))
        tx.replace(LEADERS, top_groups.select(rank.alias("place"), "*"))

    return maintain_totals(
        table, lake, group_col, amount_col, continuous, write_top_groups
    )
