"""Sales analytics queries."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.analytics import baskets, cancellation, sales, views
from rowtide.analytics.segments import segment_customers
from rowtide.jobs.export import export_order_documents
from rowtide.plans.data import MID_MONTH_MS, ShopData
from rowtide.session import materialize, create_scratch_folder
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS


def order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current order count and revenue per status directly from the raw feed."""
    return sales.status_report(ShopData(spark, data_dir).feed())


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for orders, revenue, units and changes per current customer."""
    views.register_views(ShopData(spark, data_dir).histories())
    return spark.sql(views.CUSTOMER_ACTIVITY_SQL)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each current order with its items as one nested JSON record."""
    shop = ShopData(spark, data_dir)
    documents_df = materialize(
        sales.build_order_documents(shop.history(ORDERS), shop.history(ORDER_ITEMS))
    )
    export_order_documents(
        documents_df, f"{create_scratch_folder(spark, 'export')}/orders"
    )
    return documents_df


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current orders, buyers and revenue by day and status, with subtotals."""
    return sales.revenue_rollup(ShopData(spark, data_dir).current(ORDERS))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose current metrics differ from those reported on 15 March."""
    order_history = ShopData(spark, data_dir).history(ORDERS)
    return sales.find_restatements(order_history, MID_MONTH_MS, date(2025, 3, 15))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month among completed orders."""
    shop = ShopData(spark, data_dir)
    completed_orders_df = shop.current(ORDERS).where(col("status") == "COMPLETED")
    return sales.top_products(completed_orders_df, shop.history(ORDER_ITEMS), count=10)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers and revenue per monthly sign-up cohort and month relative to sign-up."""
    shop = ShopData(spark, data_dir)
    return sales.cohort_retention(shop.current(CUSTOMERS), shop.current(ORDERS))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day order count and value per status."""
    return sales.daily_backlog(ShopData(spark, data_dir).history(ORDERS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets that appear in at least five orders and 0.1% of orders."""
    items_df = ShopData(spark, data_dir).current(ORDER_ITEMS)
    return baskets.frequent_product_sets(
        items_df, min_share=Fraction(1, 1000), min_baskets=5
    )


def predict_order_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cancellation model on orders created before 15 March; score the rest."""
    examples_df = materialize(
        cancellation.build_training_examples(ShopData(spark, data_dir).log(ORDERS))
    )
    is_training = col("ts_ms") < MID_MONTH_MS
    model = cancellation.train(examples_df.where(is_training))
    model.save(f"{create_scratch_folder(spark, 'models')}/cancellation")
    return cancellation.score(examples_df.where(~is_training), model).select(
        "id", "risk", "cancelled"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count and revenue."""
    return segment_customers(ShopData(spark, data_dir).current(ORDERS), segments=5)
