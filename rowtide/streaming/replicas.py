"""Replicate tables with declared schemas and arbitrary primary keys from change events alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.lake import Lake, Transaction
from rowtide.lake.dedup import insert_new_changes
from rowtide.lake.merge import upsert
from rowtide.lake.store import DELETED, SEQUENCE
from rowtide.model import DELETE, READ, TableSpec
from rowtide.operators.envelope import content_hash
from rowtide.operators.state import get_latest_per_key
from rowtide.session import map_concurrently
from rowtide.streaming.delivery import route_or_quarantine
from rowtide.streaming.runner import write_transactional_batches


def changes_table_name(spec: TableSpec) -> str:
    return f"{spec.name}_changes"


def maintain_replicas(
    records: DataFrame, specs: Sequence[TableSpec], lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Maintain each table's replica in ``<name>`` and deduplicated changes in ``<name>_changes``.

    For each key, the change with the highest LSN determines the row and its ``last_lsn``. Keys
    without changes use their snapshot row. Different changes with the same LSN are resolved in
    favor of the greater values, so the result is independent of arrival order. Events that cannot
    be applied, including those with a null key column, go to ``quarantine``.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        changes = route_or_quarantine(tx, batch, specs)
        map_concurrently(
            lake.spark, lambda spec: _replicate(tx, spec, changes[spec.name]), specs
        )

    return write_transactional_batches(
        records, lake, "replicas", process_batch, continuous
    )


def _replicate(tx: Transaction, spec: TableSpec, changes: DataFrame) -> None:
    hashed = changes.withColumn("_content", content_hash(spec))
    op = col("op")
    new_changes = insert_new_changes(
        tx, changes_table_name(spec), hashed, [*spec.keys, "lsn", "_content"]
    )
    last_lsn = when(op != READ, col("lsn")).alias("last_lsn")
    rows = new_changes.select(*spec.names, last_lsn, (op == DELETE).alias(DELETED))
    if spec.name in tx.tables:
        existing_rows = tx.stored_among(
            spec.name, rows.select(spec.keys).distinct()
        ).drop(SEQUENCE)
        rows = rows.unionByName(existing_rows, allowMissingColumns=True)
    latest_rows = get_latest_per_key(
        rows, spec.keys, "last_lsn", *spec.value_names, DELETED
    )
    upsert(tx, spec.name, latest_rows, spec.keys, deleted=col(DELETED))
