"""Table specs for the shop database, which the jobs capture by default."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from rowtide.model import ColumnSpec, TableSpec

MONEY = DecimalType(10, 2)

CUSTOMERS = TableSpec(
    "customers",
    (
        ColumnSpec("id", LongType(), required=True),
        ColumnSpec("name", StringType(), required=True, max_length=100),
        ColumnSpec("email", StringType(), required=True, max_length=100, unique=True),
        ColumnSpec("created_at", TimestampNTZType(), default_now=True),
        ColumnSpec("updated_at", TimestampNTZType(), default_now=True, touched=True),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        ColumnSpec("id", LongType(), required=True),
        ColumnSpec("customer_id", LongType(), parent="customers"),
        ColumnSpec("order_date", TimestampNTZType(), default_now=True),
        ColumnSpec("total_amount", MONEY, required=True),
        ColumnSpec("status", StringType(), required=True, max_length=20),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ColumnSpec("id", LongType(), required=True),
        ColumnSpec("order_id", LongType(), parent="orders"),
        ColumnSpec("product_name", StringType(), required=True, max_length=100),
        ColumnSpec("quantity", IntegerType(), required=True),
        ColumnSpec("price", MONEY, required=True),
    ),
)

# In foreign key dependency order: parent tables before child tables.
TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
