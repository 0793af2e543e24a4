"""Queries that replay a table's snapshot and change log."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, translate, trim, when

from rowtide.functions.times import WEEK_MS
from rowtide.model import DELETE
from rowtide.operators import history, identity, state
from rowtide.plans.data import MID_MONTH_MS, ShopData
from rowtide.session import create_scratch_folder
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.sources.files import write_new_table

PII_COLUMNS = ("name", "email")


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customers after applying all changes."""
    return state.current_rows(ShopData(spark, data_dir).history(CUSTOMERS))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table as of the start of 15 March."""
    return state.rows_as_of(ShopData(spark, data_dir).history(ORDERS), MID_MONTH_MS)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net order inserts, updates and deletes between 8 and 22 March."""
    order_history = ShopData(spark, data_dir).history(ORDERS)
    return state.net_changes(
        order_history, MID_MONTH_MS - WEEK_MS, MID_MONTH_MS + WEEK_MS
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted log: each order's latest change up to 15 March, plus all later changes."""
    compacted_df = state.compact_log(
        ShopData(spark, data_dir).log(ORDERS), ORDERS, MID_MONTH_MS
    )
    stored_df = write_new_table(
        compacted_df, f"{create_scratch_folder(spark, 'compacted')}/order_log"
    )
    return stored_df.select("lsn", "id", "op", "ts_ms", *ORDERS.value_names)


def snapshot_then_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each order item's snapshot row and changes into numbered row versions."""
    return history.number_row_versions(ShopData(spark, data_dir).history(ORDER_ITEMS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 customer dimension that tracks name and email."""
    table_history = ShopData(spark, data_dir).history(CUSTOMERS)
    dimension_df = history.build_scd_type2(table_history, PII_COLUMNS)
    return write_new_table(
        dimension_df, f"{create_scratch_folder(spark, 'dimension')}/customers"
    )


def rebuild_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the full before image for each order change."""
    return history.rebuild_before_images(ShopData(spark, data_dir).history(ORDERS))


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each column changed by an order update."""
    return history.build_column_audit_trail(ShopData(spark, data_dir).history(ORDERS))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in each status."""
    return history.summarize_transitions(
        ShopData(spark, data_dir).history(ORDERS), "status"
    )


def enrich_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each non-delete order change to its customer as of the change's log position."""
    shop = ShopData(spark, data_dir)
    columns = ["lsn", "id", "customer_id", "total_amount"]
    changes_df = shop.log(ORDERS).where(col("op") != DELETE).select(columns)
    return history.join_as_of(
        changes_df, "customer_id", shop.history(CUSTOMERS), PII_COLUMNS
    ).select(
        *columns,
        isnotnull("parent").alias("customer_found"),
        *(
            col("parent")[name].alias(f"customer_{name}")
            for name in (*PII_COLUMNS, "lsn")
        ),
    )


def undo_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the rollback of the transaction that affected the most orders."""
    order_history = ShopData(spark, data_dir).history(ORDERS)
    return history.plan_transaction_rollback(
        order_history, history.find_largest_transaction(order_history.log, ORDERS)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of orders with all their changes, for spot checks."""
    log_df = ShopData(spark, data_dir).log(ORDERS)
    projected_df = log_df.select("lsn", "id", "op", "ts_ms", "total_amount", "status")
    return history.sample_histories(projected_df, ORDERS, share=0.05)


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each customer primary key change to the customer's final ID."""
    return identity.trace_key_lineage(
        ShopData(spark, data_dir).log(CUSTOMERS), CUSTOMERS
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs to one identity if they have ever shared a normalized email."""
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    table_history = ShopData(spark, data_dir).history(CUSTOMERS)
    return identity.resolve_identities(
        table_history, when(trim("email") != "", normalized_email)
    )


def purge_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the customer history with deleted customers' names and emails redacted."""
    redacted_df = identity.redact_erased_pii(
        ShopData(spark, data_dir).history(CUSTOMERS), PII_COLUMNS
    )
    stored_df = write_new_table(
        redacted_df, f"{create_scratch_folder(spark, 'purged')}/customer_history"
    )
    return stored_df.select(
        "id", "lsn", "op", "erased", "name", "email", "old_name", "old_email"
    )
