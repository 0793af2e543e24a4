"""Streaming jobs that enrich order changes and join orders to their items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, sequence
from pyspark.sql.streaming import StreamingQuery

from rowtide.analytics.sales import line_amount, with_customer
from rowtide.functions.times import floor_div
from rowtide.lake import Lake, Transaction
from rowtide.lake.dedup import insert_new_changes
from rowtide.model import CREATE, DELETE
from rowtide.operators.frames import unpack_struct, union_as_structs
from rowtide.operators.pruning import prune_by_keys
from rowtide.operators.skew import salted_join
from rowtide.session import map_concurrently
from rowtide.streaming.runner import write_transactional_batches

ENRICHED = "enriched_orders"
PAIRS = "order_item_pairs"
_NEW_ORDERS = "new_orders"
_NEW_ITEMS = "new_items"


def enrich_order_changes(
    changes: DataFrame, customers: DataFrame, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Left join non-delete changes with their customers and append them to ``enriched_orders``.

    The join runs per batch rather than on the stream to handle skew: otherwise a customer with a
    large share of a batch's orders would send them all to one task. Small batches prune the
    customers by key first, to avoid shuffling the whole table every time.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        customer_ids = batch.select(col("customer_id").alias("id"))
        tx.append(
            ENRICHED,
            with_customer(batch, prune_by_keys(customers, customer_ids, batch.count())),
        )

    rows = changes.where(col("op") != DELETE)
    return write_transactional_batches(
        rows, lake, "enriched orders", process_batch, continuous
    )


def match_items_to_orders(
    order_changes: DataFrame,
    item_changes: DataFrame,
    lake: Lake,
    within_ms: int,
    continuous: bool = False,
) -> StreamingQuery:
    """Append items and their orders to ``order_item_pairs`` if created at most ``within_ms`` apart.

    Either side may arrive first, with any delay. A stream-stream join would need either a
    watermark, which drops late pairs, or unbounded state for both streams. Instead, create events
    are buffered in lake tables, and a pair is emitted once both sides have arrived.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        def insert_creates(name: str) -> DataFrame:
            return insert_new_changes(
                tx, name, unpack_struct(batch, name), ["id", "lsn"]
            )

        old_item_parts = tx.parts(_NEW_ITEMS)
        new_orders, new_items = map_concurrently(
            batch.sparkSession, insert_creates, [_NEW_ORDERS, _NEW_ITEMS]
        )
        all_orders = tx.stored(_NEW_ORDERS)
        old_items = tx.stored(_NEW_ITEMS, old_item_parts)
        if old_item_parts:
            all_orders = _filter_to_time_range(all_orders, new_items, within_ms)
            old_items = _filter_to_time_range(old_items, new_orders, within_ms)
        new_item_pairs = _join_orders_to_items(all_orders, new_items, within_ms)
        new_order_pairs = _join_orders_to_items(new_orders, old_items, within_ms)
        tx.append(PAIRS, new_item_pairs.unionByName(new_order_pairs))

    is_create = col("op") == CREATE
    header_cols = ("id", "lsn", "ts_ms")
    orders = order_changes.where(is_create).select(*header_cols, "customer_id")
    items = item_changes.where(is_create & isnotnull("order_id")).select(
        *header_cols, "order_id", "product_name", line_amount().alias("line_amount")
    )
    creates = union_as_structs({_NEW_ORDERS: orders, _NEW_ITEMS: items})
    return write_transactional_batches(
        creates, lake, f"items matched within {within_ms} ms", process_batch, continuous
    )


def _filter_to_time_range(
    stored: DataFrame, incoming: DataFrame, within_ms: int
) -> DataFrame:
    """Filter to the incoming time range, padded by ``within_ms``, so the scan skips older data."""
    bounds = incoming.agg(
        F.min("ts_ms") - within_ms, F.max("ts_ms") + within_ms
    ).first()
    return stored.where(col("ts_ms").between(*bounds))


def _join_orders_to_items(
    orders: DataFrame, items: DataFrame, within_ms: int
) -> DataFrame:
    """Join on order id and time bucket, to limit fan-out when an id is created many times."""
    created_ms = col("ts_ms")
    bucket_ms = max(2 * within_ms, 1)
    buckets = sequence(
        *(
            floor_div(created_ms + offset, bucket_ms)
            for offset in (-within_ms, within_ms)
        )
    )
    order_side = orders.select(
        col("id").alias("order_id"),
        explode(buckets).alias("slot"),
        col("lsn").alias("order_lsn"),
        created_ms.alias("order_ms"),
        "customer_id",
    )
    item_side = items.withColumn(
        "slot", floor_div(created_ms, bucket_ms)
    ).withColumnsRenamed({"id": "item_id", "lsn": "item_lsn"})
    delay = (created_ms - col("order_ms")).alias("delay_ms")
    return (
        salted_join(
            item_side, order_side, ["order_id", "slot"], ["item_id", "item_lsn"]
        )
        .where(F.abs(delay) <= within_ms)
        .select(
            "order_id",
            "order_lsn",
            "item_id",
            "item_lsn",
            "customer_id",
            "product_name",
            "line_amount",
            delay,
        )
    )
