"""Alerts for new orders that stay in a status past a timeout.

Two state tables support restarts and late-arriving changes: ``moves`` holds every transition out
of the monitored status, and ``waiting`` holds the create events that no transition has resolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.lake import Lake, Transaction
from rowtide.lake.merge import upsert
from rowtide.lake.store import DELETED
from rowtide.model import CREATE, DELETE
from rowtide.operators.frames import union_all
from rowtide.operators.ordered import KeyOrder, min_after
from rowtide.streaming.runner import write_transactional_batches

ALERTS_TABLE = "stalled_orders"
_WAITING, _MOVES = "waiting", "moves"
_ALERT_KEY = ["id", "lsn"]
_ALERT_COLUMNS = [*_ALERT_KEY, "customer_id", "total_amount", "deadline_ms"]


def alert_on_stalled_orders(
    changes: DataFrame,
    lake: Lake,
    status: str,
    timeout_ms: int,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain ``stalled_orders``: orders created in ``status`` and still in it after ``timeout_ms``.

    Event time is the maximum commit timestamp seen, so an order with no further changes triggers
    an alert once other changes advance event time past its deadline. A late-arriving transition
    that was committed by the deadline retracts the alert.
    """
    op = col("op")
    commit_ms = col("ts_ms")
    has_status = col("status").eqNullSafe(status)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        previous_ms = tx.notes.get("time_ms")
        current_ms = batch.agg(greatest(F.max(commit_ms), lit(previous_ms))).first()[0]
        tx.notes["time_ms"] = current_ms
        new_orders = batch.where((op == CREATE) & has_status)
        creates = new_orders.withColumn("deadline_ms", commit_ms + timeout_ms).select(
            _ALERT_COLUMNS
        )
        transitions = batch.where((op == DELETE) | ~has_status).select(
            *_ALERT_KEY, commit_ms.alias("moved_ms")
        )
        _update_alerts(
            tx,
            _update_pending_orders(tx, creates, transitions),
            previous_ms,
            current_ms,
        )

    order_changes = changes.select(
        *_ALERT_KEY, "op", "ts_ms", "customer_id", "total_amount", "status"
    )
    job_name = f"alerts on {status} after {timeout_ms} ms"
    return write_transactional_batches(
        order_changes, lake, job_name, process_batch, continuous
    )


def _update_pending_orders(
    tx: Transaction, creates: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Evaluate new orders and pending orders with new transitions; return the upserted rows."""
    transitions = tx.append(_MOVES, transitions)
    if _WAITING in tx.tables:
        affected_orders = tx.read(_WAITING, among=transitions.select("id").distinct())
        creates = tx.stage(creates.unionByName(affected_orders))
        transitions = tx.read(_MOVES, among=creates.select("id").distinct())

    # A create is resolved if the earliest transition with a higher LSN committed by the deadline.
    events = union_all([creates, transitions])
    ordering = KeyOrder.measure(events, ["id"], ["lsn"])
    scanned = ordering.scan(
        ordering.distinct(events), first_move_ms=min_after(col("moved_ms"))
    )
    is_resolved = coalesce(col("first_move_ms") <= col("deadline_ms"), lit(False))
    pending_updates = scanned.where(isnotnull("deadline_ms")).select(
        *_ALERT_COLUMNS, is_resolved.alias(DELETED)
    )
    return upsert(tx, _WAITING, pending_updates, _ALERT_KEY, deleted=col(DELETED))


def _update_alerts(
    tx: Transaction,
    pending_updates: DataFrame,
    previous_ms: int | None,
    current_ms: int | None,
) -> None:
    """Alert on newly overdue orders, and upsert or retract alerts for re-evaluated older ones."""
    deadline = col("deadline_ms")
    was_overdue = lit(False) if previous_ms is None else deadline < previous_ms
    newly_overdue = tx.read(_WAITING, where=~was_overdue & (deadline < current_ms))
    overdue_updates = pending_updates.where(was_overdue)
    active_alerts = overdue_updates.where(~col(DELETED)).select(_ALERT_COLUMNS)
    upsert(
        tx,
        ALERTS_TABLE,
        newly_overdue.unionByName(active_alerts),
        _ALERT_KEY,
        retract=overdue_updates.where(DELETED),
    )
