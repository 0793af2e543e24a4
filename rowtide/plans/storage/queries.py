"""Queries that build lake tables and read them back."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StringType

from rowtide.jobs.daily_versions import commit_daily_versions, describe_daily_versions
from rowtide.jobs.migration import store_across_migration
from rowtide.lake import Lake
from rowtide.model import ColumnSpec
from rowtide.operators.frames import union_with_label
from rowtide.plans.data import ShopData
from rowtide.session import create_scratch_folder
from rowtide.shop import ORDERS, TABLES
from rowtide.streaming import mart
from rowtide.streaming.delivery import write_change_tables
from rowtide.streaming.tables import maintain_mirror

# A stored log receives no more events, so every day in it can be treated as closed.
END_OF_TIME_MS = 2**63 - 1
# Starting 2025-03-12 00:00 UTC, orders have higher-precision amounts and a coupon code.
MIGRATION_MS = 1_741_737_600_000
MIGRATED_ORDERS = replace(
    ORDERS,
    columns=(
        *ORDERS.only("customer_id", "order_date").columns,
        replace(ORDERS.column("total_amount"), type=DecimalType(12, 2)),
        ORDERS.column("status"),
        ColumnSpec("coupon_code", StringType()),
    ),
)


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into three typed change tables; return an amount and label per change."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    write_change_tables(
        ShopData(spark, data_dir).feed_stream(), TABLES, lake
    ).awaitTermination()
    renames_by_table = {
        "customers": {"name": "label"},
        "orders": {"total_amount": "amount", "status": "label"},
        "order_items": {"price": "amount", "product_name": "label"},
    }
    version = lake.version()
    changes_df = union_with_label(
        {
            name: version.read(name).withColumnsRenamed(renames_by_table[name])
            for name in renames_by_table
        }
    )
    return changes_df.select(
        "table_name", "id", "lsn", "op", "ts_ms", "amount", "label"
    )


def lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an orders table from the snapshot and merge the change log in micro-batches."""
    lake = Lake(spark, create_scratch_folder(spark, "mirror"))
    maintain_mirror(ShopData(spark, data_dir).backfill(ORDERS), lake).awaitTermination()
    return lake.read(ORDERS.name)


def maintain_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized order mart from the snapshot and update it from all three logs."""
    shop = ShopData(spark, data_dir)
    lake = Lake(spark, create_scratch_folder(spark, "mart"))
    mart.maintain_order_mart(*map(shop.live_history, TABLES), lake).awaitTermination()
    return lake.read(mart.MART_TABLE)


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order events across a migration, evolving the table schema; return all events."""
    lake = Lake(spark, create_scratch_folder(spark, "evolution"))
    feed_df = ShopData(spark, data_dir).feed()
    store_across_migration(feed_df, ORDERS, MIGRATED_ORDERS, MIGRATION_MS, lake)
    output_columns = [
        "record_id",
        "id",
        "lsn",
        "op",
        "total_amount",
        "status",
        "coupon_code",
    ]
    return lake.read(ORDERS.name).select(output_columns)


def table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit one orders version per capture day, retain seven, and summarize daily changes."""
    order_history = ShopData(spark, data_dir).history(ORDERS)
    lake = Lake(spark, create_scratch_folder(spark, "versions"))
    commit_daily_versions(order_history, lake, keep=7, closed_ms=END_OF_TIME_MS)
    versions_df = describe_daily_versions(
        order_history, "total_amount"
    ).withColumnRenamed("total", "revenue")
    return versions_df.withColumn("retained", col("version_no") >= lake.oldest())
