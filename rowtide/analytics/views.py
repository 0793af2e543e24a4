"""Spark SQL views and queries over captured tables."""

from collections.abc import Iterable

from rowtide.model import TableHistory
from rowtide.operators.state import current_rows

# Aggregate orders and items before joining to customers to avoid join fan-out and skew.
CUSTOMER_ACTIVITY_SQL = """
WITH units AS (
    SELECT order_id, sum(quantity) AS units FROM order_items_current GROUP BY order_id
), bought AS (
    SELECT o.customer_id, count(*) AS order_count, sum(o.total_amount) AS revenue,
           max(o.order_date) AS last_order_date, sum(u.units) AS units
    FROM orders_current o LEFT JOIN units u ON u.order_id = o.id
    GROUP BY o.customer_id
), changed AS (
    SELECT id, count(*) AS change_count FROM customers_changes GROUP BY id
)
SELECT c.id, c.name,
       coalesce(b.order_count, 0) AS order_count,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(38, 2)) AS revenue,
       b.last_order_date,
       coalesce(b.units, 0) AS units,
       coalesce(x.change_count, 0) AS change_count
FROM customers_current c
LEFT JOIN bought b ON b.customer_id = c.id
LEFT JOIN changed x ON x.id = c.id
"""


def register_views(tables: Iterable[TableHistory]) -> None:
    """Register ``<table>_changes`` (deduplicated) and ``<table>_current`` as temporary views."""
    for table in tables:
        spec = table.spec
        changes = table.log.dropDuplicates([*spec.keys, "lsn"])
        changes.createOrReplaceTempView(f"{spec.name}_changes")
        current_rows(table).createOrReplaceTempView(f"{spec.name}_current")
