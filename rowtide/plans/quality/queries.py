"""Queries that detect data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.analytics import quality
from rowtide.analytics.sales import find_total_mismatches
from rowtide.jobs import replica_repair
from rowtide.lake import Lake
from rowtide.operators import constraints
from rowtide.operators.frames import union_with_label
from rowtide.operators.history import find_sequence_violations
from rowtide.operators.replicas import find_discrepancies
from rowtide.plans.data import ShopData
from rowtide.session import create_scratch_folder
from rowtide.shop import ORDER_ITEMS, ORDERS, TABLES


def column_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate nullability, length or numeric constraints."""
    dumps = ShopData(spark, data_dir).dumps()
    return union_with_label(
        {name: constraints.find_column_violations(dump) for name, dump in dumps.items()}
    )


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and emails in the staged data."""
    dumps = ShopData(spark, data_dir).dumps()
    return union_with_label(
        {name: constraints.find_unique_violations(dump) for name, dump in dumps.items()}
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned staged rows: orders without a customer and items without an order."""
    dumps = ShopData(spark, data_dir).dumps()
    return union_with_label(
        {
            "orders": constraints.find_orphan_rows(
                dumps["orders"], "customer_id", dumps["customers"]
            ),
            "order_items": constraints.find_orphan_rows(
                dumps["order_items"], "order_id", dumps["orders"]
            ),
        }
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failing staged rows per table and rule, including order total mismatches."""
    dumps = ShopData(spark, data_dir).dumps()
    mismatches_df = quality.find_staged_total_mismatches(
        dumps["orders"], dumps["order_items"]
    )
    return quality.quality_report(dumps, {"orders": {"total": mismatches_df}})


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table's snapshot, change log and resulting state."""
    histories = ShopData(spark, data_dir).histories()
    return union_with_label(
        {history.spec.name: quality.count_loaded_rows(history) for history in histories}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and length for each column of the current tables."""
    shop = ShopData(spark, data_dir)
    return union_with_label(
        {
            spec.name: quality.profile_columns(shop.current(spec), spec)
            for spec in TABLES
        }
    )


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence violations in the three logs that indicate a missing earlier change."""
    histories = ShopData(spark, data_dir).histories()
    return union_with_label(
        {history.spec.name: find_sequence_violations(history) for history in histories}
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders whose total differs from the sum of their current items."""
    shop = ShopData(spark, data_dir)
    return find_total_mismatches(shop.current(ORDERS), shop.current(ORDER_ITEMS))


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra, duplicate or mismatched orders in the downstream replica."""
    shop = ShopData(spark, data_dir)
    discrepancies_df = find_discrepancies(
        shop.snapshot(ORDERS), shop.replica(ORDERS), ORDERS
    )
    return discrepancies_df.drop(*ORDERS.value_names)


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a stored copy of the replica with the current orders; return the applied repairs."""
    shop = ShopData(spark, data_dir)
    lake = Lake(spark, create_scratch_folder(spark, "replica"))
    return replica_repair.repair_replica(
        shop.current(ORDERS), shop.replica(ORDERS), ORDERS, lake
    )
