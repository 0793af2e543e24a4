"""The order mart: one denormalized row per order, maintained from three change streams."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.analytics.sales import (
    item_totals,
    line_amount,
    with_customer,
    with_item_totals,
)
from rowtide.lake import Lake, Transaction
from rowtide.lake.merge import upsert
from rowtide.lake.mirror import merge_and_get_changes, seed_mirror
from rowtide.lake.totals import add_to_totals
from rowtide.model import TableHistory, TableSpec
from rowtide.operators.frames import unpack_struct, union_as_structs, union_all
from rowtide.operators.skew import HotKeys, find_hot_keys, lookup_join
from rowtide.operators.state import to_weighted_deltas
from rowtide.session import run_concurrently
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.streaming.runner import write_transactional_batches

MART_TABLE = "order_mart"

# Batches below this fraction of the mirrors' size in bytes prune lookups by key before shuffling.
# Larger batches need most of the rows anyway.
SMALL_BATCH_FRACTION = 0.05

# The mart is built from per-order totals and from mirrors that store only the columns it needs.
_CUSTOMER_DIM_SPEC = CUSTOMERS.only("name", "email")
_ITEMS = ORDER_ITEMS.only("order_id", "quantity", "price")
_MIRRORED_TABLES = (_CUSTOMER_DIM_SPEC, ORDERS, _ITEMS)
_ITEM_TOTALS = "item_totals"


def maintain_order_mart(
    customers: TableHistory,
    orders: TableHistory,
    items: TableHistory,
    lake: Lake,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain ``order_mart``: each current order joined with its customer and item totals.

    Each batch is merged into the mirrors and the affected orders are recomputed in a single
    commit. Only changes to values used by the mart count, so duplicates, stale changes and
    timestamp-only updates write no rows, even for the customer with the most orders.
    """
    sources = [
        replace(t, spec=spec)
        for t, spec in zip((customers, orders, items), _MIRRORED_TABLES)
    ]

    def seed(tx: Transaction) -> None:
        def seed_mart() -> None:
            rows = _build_mart_rows(
                orders.snapshot, customers.snapshot, item_totals(items.snapshot)
            )
            upsert(tx, MART_TABLE, rows, ["id"])

        mirror_tasks = (
            partial(seed_mirror, tx, table.spec, table.snapshot) for table in sources
        )
        seed_totals = partial(
            _update_item_totals, tx, items.snapshot.withColumn("weight", lit(1))
        )
        run_concurrently(lake.spark, seed_mart, seed_totals, *mirror_tasks)

    logs = {
        table.spec.name: table.log.select("lsn", "op", *table.spec.names)
        for table in sources
    }
    return write_transactional_batches(
        union_as_structs(logs),
        lake,
        "the order mart",
        _apply_batch,
        continuous,
        seed=seed,
    )


def _apply_batch(tx: Transaction, batch: DataFrame) -> None:
    def merge_mirror(spec: TableSpec) -> DataFrame:
        return merge_and_get_changes(tx, spec, unpack_struct(batch, spec.name))

    def merge_and_get_changed_keys(spec: TableSpec) -> DataFrame:
        key = coalesce("after.id", "before.id").alias("id")
        return tx.stage(merge_mirror(spec).select(key, isnull("after").alias("gone")))

    changed_customers, changed_orders, changed_totals = run_concurrently(
        batch.sparkSession,
        partial(merge_and_get_changed_keys, _CUSTOMER_DIM_SPEC),
        partial(merge_and_get_changed_keys, ORDERS),
        lambda: _update_item_totals(tx, to_weighted_deltas(merge_mirror(_ITEMS))),
    )
    affected_ids = [
        changed_orders.select("id"),
        changed_totals.select(col("order_id").alias("id")),
    ]
    hot_keys = None
    if not changed_customers.isEmpty():
        # This is the only mirror lookup on a column that the files are not sorted by.
        order_keys = tx.stored(ORDERS.name).select("id", "customer_id")
        changed_customer_ids = changed_customers.select(col("id").alias("customer_id"))
        hot_keys = find_hot_keys(order_keys, "customer_id")
        affected_ids.append(
            lookup_join(
                order_keys, changed_customer_ids, "customer_id", "left_semi", hot_keys
            ).select("id")
        )
    affected_ids = tx.stage(union_all(affected_ids).distinct())

    orders = tx.read(ORDERS.name, among=affected_ids).select(ORDERS.names)
    customer_ids = order_ids = None
    if _batch_size_ratio(tx) < SMALL_BATCH_FRACTION:
        orders = tx.stage(orders)
        order_ids = affected_ids.toDF("order_id")
        customer_ids = orders.select(col("customer_id").alias("id")).distinct()
    customers = tx.read(_CUSTOMER_DIM_SPEC.name, among=customer_ids, by_key=True)
    totals = tx.read(_ITEM_TOTALS, among=order_ids, by_key=True)
    rows = _build_mart_rows(
        orders, customers, totals.toDF("id", "item_count", "item_total"), hot_keys
    )
    upsert(tx, MART_TABLE, rows, ["id"], retract=changed_orders.where("gone"))


def _update_item_totals(tx: Transaction, signed: DataFrame) -> DataFrame:
    deltas_with_order_id = signed.where(isnotnull("order_id"))
    return add_to_totals(
        tx, _ITEM_TOTALS, deltas_with_order_id, "order_id", line_amount()
    )


def _build_mart_rows(
    orders: DataFrame,
    customers: DataFrame,
    totals: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    return with_item_totals(
        with_customer(orders, customers, hot_keys).drop("customer_found"), totals
    )


def _batch_size_ratio(tx: Transaction) -> float:
    mirror_parts = [tx.parts(spec.name) for spec in _MIRRORED_TABLES]
    batch_bytes = sum(parts[-1].size for parts in mirror_parts)
    return batch_bytes / sum(part.size for parts in mirror_parts for part in parts)
