"""Queries that run a streaming job over the stored change logs and return its output."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from rowtide.lake import Lake
from rowtide.plans.data import BACKFILL_BATCHES, ShopData
from rowtide.session import create_scratch_folder
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.sources.tables import read_table, replay_in_order
from rowtide.streaming import alerts, orders, tables, windows

_SALES_COLUMN_RENAMES = {"row_count": "order_count", "total": "revenue"}


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order change stream with customer details from the snapshot."""
    shop = ShopData(spark, data_dir)
    lake = Lake(spark, create_scratch_folder(spark, "enriched"))
    columns = ["lsn", "id", "op", "customer_id", "total_amount", "status"]
    changes_df = shop.log_stream(ORDERS).select(columns)
    orders.enrich_order_changes(
        changes_df, shop.snapshot(CUSTOMERS), lake
    ).awaitTermination()
    return lake.read(orders.ENRICHED)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update order count and revenue per status after each micro-batch."""
    order_history = ShopData(spark, data_dir).backfill(
        ORDERS.only("status", "total_amount")
    )
    lake = Lake(spark, create_scratch_folder(spark, "totals"))
    tables.maintain_totals(
        order_history, lake, "status", "total_amount"
    ).awaitTermination()
    return lake.read(tables.TOTALS).withColumnsRenamed(_SALES_COLUMN_RENAMES)


def live_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 100 customers by total order value after each micro-batch."""
    order_history = ShopData(spark, data_dir).live_history(ORDERS)
    lake = Lake(spark, create_scratch_folder(spark, "leaders"))
    tables.maintain_top_groups(
        order_history, lake, "customer_id", "total_amount", 100
    ).awaitTermination()
    return lake.read(tables.LEADERS).withColumnsRenamed(_SALES_COLUMN_RENAMES)


def closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the final order change count for each hourly window, using a 10-minute watermark."""
    changes_df = ShopData(spark, data_dir).log(ORDERS).select("ts_ms", "capture_ms")
    output_dir = create_scratch_folder(spark, "hours")
    window_and_delay_ms = (HOUR_MS, 10 * MINUTE_MS)
    for stream_df in replay_in_order(changes_df, "capture_ms", BACKFILL_BATCHES):
        windows.count_closed_windows(
            stream_df, output_dir, *window_and_delay_ms
        ).awaitTermination()
    windows.report_late_rows(changes_df, output_dir, *window_and_delay_ms)
    return read_table(spark, output_dir, windows.COUNTS_SCHEMA)


def sliding_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new order count and revenue over one-hour windows that slide every 15 minutes."""
    changes_df = ShopData(spark, data_dir).log_stream(ORDERS)
    lake = Lake(spark, create_scratch_folder(spark, "sliding"))
    windows.maintain_sliding_revenue(
        changes_df, lake, HOUR_MS, 15 * MINUTE_MS
    ).awaitTermination()
    return lake.read(windows.WINDOWS)


def order_item_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new orders to items added within an hour, using a stream-stream join."""
    shop = ShopData(spark, data_dir)
    lake = Lake(spark, create_scratch_folder(spark, "pairs"))
    streams = shop.log_stream(ORDERS), shop.log_stream(ORDER_ITEMS)
    orders.match_items_to_orders(*streams, lake, HOUR_MS).awaitTermination()
    return lake.read(orders.PAIRS)


def customer_change_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's changes with a 30-minute inactivity gap."""
    changes_df = ShopData(spark, data_dir).log_stream(CUSTOMERS)
    lake = Lake(spark, create_scratch_folder(spark, "sessions"))
    windows.maintain_sessions(changes_df, lake, 30 * MINUTE_MS).awaitTermination()
    return lake.read(windows.SESSIONS)


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for orders still pending one day after creation."""
    changes_df = ShopData(spark, data_dir).log_stream(ORDERS)
    lake = Lake(spark, create_scratch_folder(spark, "alerts"))
    alerts.alert_on_stalled_orders(
        changes_df, lake, "PENDING", DAY_MS
    ).awaitTermination()
    return lake.read(alerts.ALERTS_TABLE)
