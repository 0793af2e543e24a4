"""Sales reports on orders, customers and order items.

Join keys can be skewed: one customer can account for a large share of orders, and one order for a
large share of items. Facts are therefore aggregated before joining, or joined with
:func:`rowtide.operators.skew.lookup_join`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lead,
    lit,
    month,
    row_number,
    sort_array,
    struct,
    when,
    year,
)

from rowtide.functions.logic import is_distinct_from
from rowtide.functions.numbers import TOTAL_TYPE, sum_amounts, zero_if_null
from rowtide.functions.times import month_start, utc_day
from rowtide.model import TableHistory
from rowtide.operators.envelope import rebuild_from_feed
from rowtide.operators.history import compute_daily_net_changes
from rowtide.operators.skew import HotKeys, find_hot_keys, lookup_join
from rowtide.operators.state import compare_states, current_rows, to_weighted_deltas
from rowtide.shop import ORDERS


def line_amount() -> Column:
    return col("quantity") * col("price")


def order_totals(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``order_count`` and ``revenue`` per group. Null keys form their own group."""
    return orders.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"), sum_amounts("total_amount").alias("revenue")
    )


def status_report(records: DataFrame) -> DataFrame:
    """Return current order count and revenue per status from a raw feed, ignoring other records."""
    return order_totals(
        rebuild_from_feed(records, ORDERS.only("status", "total_amount")), "status"
    )


def with_customer(
    orders: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``customer_found``, ``customer_name`` and ``customer_email``, keeping every order."""
    customer_details = customers.select(
        col("id").alias("customer_id"), struct("name", "email").alias("customer")
    )
    return lookup_join(orders, customer_details, "customer_id", hot=hot_keys).select(
        *orders.columns,
        isnotnull("customer").alias("customer_found"),
        col("customer.name").alias("customer_name"),
        col("customer.email").alias("customer_email"),
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Return ``item_count`` and ``item_total`` for each order ``id`` that has items."""
    return items.groupBy(col("order_id").alias("id")).agg(
        F.count("*").alias("item_count"), sum_amounts(line_amount()).alias("item_total")
    )


def with_item_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join :func:`item_totals` onto every order, defaulting to 0 for orders with no items."""
    return orders.join(totals, "id", "left").withColumns(
        {
            "item_count": zero_if_null("item_count"),
            "item_total": zero_if_null("item_total").cast(TOTAL_TYPE),
        }
    )


def find_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose total is null or differs from the sum of their items."""
    order_total = col("total_amount")
    item_total = col("item_total")
    return (
        with_item_totals(orders.select("id", order_total), item_totals(items))
        .where(is_distinct_from(order_total, item_total))
        .withColumn("difference", (order_total - item_total).cast(TOTAL_TYPE))
    )


def build_order_documents(orders: TableHistory, items: TableHistory) -> DataFrame:
    """Return each current order with an ``order_items`` array, sorted by id and possibly empty.

    Each document is one row, so an order's items must fit in a single row. Orphaned items have no
    such limit, because large groups of them are filtered out before ``collect_list``.
    """
    current_orders = current_rows(orders).drop("last_lsn")
    current_items = current_rows(items).where(isnotnull("order_id"))
    if hot_keys := _find_large_orders(items):
        existing_ids = [
            row.id
            for row in current_orders.where(hot_keys.contains("id"))
            .select("id")
            .collect()
        ]
        current_items = current_items.where(
            ~hot_keys.contains("order_id") | col("order_id").isin(existing_ids)
        )
    item = struct("id", "product_name", "quantity", "price")
    items_by_order = current_items.groupBy("order_id").agg(
        sort_array(collect_list(item)).alias("order_items")
    )
    documents = current_orders.join(
        items_by_order.withColumnRenamed("order_id", "id"), "id", "left"
    )
    return documents.withColumn("order_items", coalesce("order_items", array()))


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day and status, with day, month and grand totals."""
    dated_orders = orders.withColumn("order_day", col("order_date").cast("date"))
    rollup_cols = ["order_month", "order_day", "status"]
    grains = array(*map(lit, ["status", "day", "month", "total"]))
    return (
        dated_orders.withColumn("order_month", month_start(col("order_day")))
        .rollup(rollup_cols)
        .agg(
            get(grains, bit_count(grouping_id())).alias("grain"),
            F.count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_amounts("total_amount").alias("revenue"),
        )
        .select("grain", *rollup_cols, "order_count", "customer_count", "revenue")
    )


def find_restatements(
    orders: TableHistory, reported_ms: int, before_day: date
) -> DataFrame:
    """Return days before ``before_day`` whose totals changed since the ``reported_ms`` report."""
    is_reported = col("weight") < 0
    dated_amounts = orders.only("order_date", "total_amount")
    states = compare_states(dated_amounts, col("capture_ms") < reported_ms, lit(True))
    amount = col("total_amount")
    daily_totals = (
        to_weighted_deltas(states)
        .withColumn("order_day", col("order_date").cast("date"))
        .where(col("order_day") < lit(before_day.isoformat()).cast("date"))
        .groupBy("order_day")
        .agg(
            count_if(is_reported).alias("reported_orders"),
            count_if(~is_reported).alias("current_orders"),
            sum_amounts(when(is_reported, amount)).alias("reported_revenue"),
            sum_amounts(when(~is_reported, amount)).alias("current_revenue"),
        )
    )
    return daily_totals.where(
        "reported_orders != current_orders OR reported_revenue != current_revenue"
    )


def top_products(orders: DataFrame, items: TableHistory, count: int) -> DataFrame:
    """Return the top ``count`` products by revenue for each month of ``orders``."""
    order_months = orders.select(
        col("id").alias("order_id"), month_start(col("order_date")).alias("order_month")
    ).dropna()
    line_items = (
        current_rows(items)
        .select("order_id", "product_name", "quantity", "price")
        .dropna()
    )
    rank_window = Window.partitionBy("order_month").orderBy(
        desc("revenue"), "product_name"
    )
    return (
        lookup_join(
            line_items, order_months, "order_id", "inner", _find_large_orders(items)
        )
        .groupBy("order_month", "product_name")
        .agg(
            F.sum("quantity").alias("units"),
            sum_amounts(line_amount()).alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= count)
        .select(
            "order_month", "place", "product_name", "units", "revenue", "order_count"
        )
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return buyers, retention and revenue by monthly sign-up cohort and months since sign-up."""
    cohort_members = customers.select(
        col("id").alias("customer_id"),
        month_start(col("created_at")).alias("cohort_month"),
    ).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    dated_orders = orders.withColumn("order_month", month_start(col("order_date")))
    monthly_activity = order_totals(dated_orders, "customer_id", "order_month").where(
        isnotnull("order_month")
    )

    def to_month_index(date_col: str) -> Column:
        return year(date_col) * 12 + month(date_col)

    return (
        monthly_activity.join(cohort_members, "customer_id")
        .withColumn(
            "months_since",
            to_month_index("order_month") - to_month_index("cohort_month"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("buyers"), sum_amounts("revenue").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "retention",
            "revenue",
        )
    )


def daily_backlog(orders: TableHistory) -> DataFrame:
    """Return the end-of-day order count and value per status for every day that has a change.

    Each order contributes only on the days it changes. Balances are running totals of those
    deltas, so the table state is never rebuilt per day.
    """
    day = utc_day(col("ts_ms"))
    daily_deltas = (
        to_weighted_deltas(
            compute_daily_net_changes(orders, day, ["status", "total_amount"])
        )
        .groupBy("status", "day")
        .agg(
            F.sum("weight").alias("orders"),
            sum_amounts(col("weight") * col("total_amount")).alias("value"),
        )
    )
    status_window = Window.partitionBy("status").orderBy(asc_nulls_first("day"))
    running_totals = daily_deltas.select(
        "status",
        "day",
        lead("day").over(status_window).alias("next_day"),
        F.sum("orders").over(status_window).alias("order_count"),
        F.sum("value").over(status_window).cast(TOTAL_TYPE).alias("amount"),
    )

    def is_effective_on(state_day: Column) -> Column:
        has_started = isnull("day") | (state_day >= col("day"))
        return has_started & (isnull("next_day") | (state_day < col("next_day")))

    # The array grows with the number of days, not the number of orders.
    calendar = (
        orders.log.select(day.alias("day")).distinct().agg(collect_list("day")).scalar()
    )
    return (
        running_totals.where(col("order_count") > 0)
        .withColumn("calendar", calendar)
        .withColumn("state_day", explode(F.filter("calendar", is_effective_on)))
        .select("state_day", "status", "order_count", "amount")
    )


def _find_large_orders(items: TableHistory) -> HotKeys:
    """Find hot ``order_id`` keys in the raw item history, which can be read without a shuffle."""
    return find_hot_keys(items.rows().where(isnotnull("order_id")), "order_id")
