"""Queries that load or modify the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, trim

from rowtide.functions.times import timestamp_ntz_lit
from rowtide.jobs import customer_requests
from rowtide.jobs.initial_load import load_tables
from rowtide.lake import Lake
from rowtide.operators import mutations
from rowtide.operators.constraints import TableDump
from rowtide.operators.frames import union_with_label
from rowtide.operators.loading import assign_serial_keys
from rowtide.plans.data import CLOCK, ShopData
from rowtide.session import create_scratch_folder
from rowtide.settings import Settings
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from rowtide.sources.files import write_new_table
from rowtide.sources.topics import FolderTopic

FEBRUARY_START = datetime(2025, 2, 1)


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into the three declared tables; return each row's ID and load status."""
    dumps = list(ShopData(spark, data_dir).dumps().values())
    return load_tables(dumps, create_scratch_folder(spark, "load"), CLOCK)


def load_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged customers and orders as typed tables, with defaults for omitted columns."""
    shop = ShopData(spark, data_dir)
    output_dir = create_scratch_folder(spark, "typed")

    def write_typed_table(dump: TableDump) -> DataFrame:
        typed_df = dump.lines.select(*dump.declared_columns(CLOCK), "line_no")
        return write_new_table(typed_df, f"{output_dir}/{dump.spec.name}").select(
            "line_no", *dump.spec.names
        )

    return union_with_label(
        {spec.name: write_typed_table(shop.dump(spec)) for spec in (CUSTOMERS, ORDERS)}
    )


def serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs, in load order, to staged items without an ID."""
    staged_df = ShopData(spark, data_dir).dump(ORDER_ITEMS).lines
    return assign_serial_keys(staged_df.select("line_no", "id"), "id")


def insert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate change events for inserting the staged names and emails as customers."""
    shop = ShopData(spark, data_dir)
    customer_dump = TableDump(
        CUSTOMERS, shop.dump(CUSTOMERS).lines.select("line_no", "name", "email")
    )
    return mutations.insert_rows(shop.snapshot(CUSTOMERS), customer_dump, CLOCK)


def update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate change events for trimming the names of customers created before February."""
    customers_df = ShopData(spark, data_dir).snapshot(CUSTOMERS)
    condition = col("created_at") < timestamp_ntz_lit(FEBRUARY_START)
    assignments = {"name": trim("name")}
    return mutations.update_rows(
        customers_df, CUSTOMERS, condition, assignments, CLOCK
    ).drop("has_old")


def delete_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate change events for deleting cancelled pre-February orders and their items."""
    shop = ShopData(spark, data_dir)
    condition = (col("status") == "CANCELLED") & (
        col("order_date") < timestamp_ntz_lit(FEBRUARY_START)
    )
    tables = [(spec, shop.snapshot(spec)) for spec in (ORDERS, ORDER_ITEMS)]
    return union_with_label(mutations.delete_rows(tables, condition)).drop("has_old")


def touch_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update trigger to the customer log, stamping only updates with ``CLOCK``."""
    log_df = ShopData(spark, data_dir).log(CUSTOMERS)
    timestamped_df = mutations.touch_updates(
        log_df, CUSTOMERS, timestamp_ntz_lit(CLOCK)
    )
    return timestamped_df.select("lsn", "op", *CUSTOMERS.names)


def apply_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer requests and publish the changes; return each outcome and affected row."""
    shop = ShopData(spark, data_dir)
    work_dir = create_scratch_folder(spark, "requests")
    lake = Lake(spark, f"{work_dir}/lake")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    customer_requests.apply_requests(
        shop.snapshot(CUSTOMERS), shop.requests(), lake, topic
    )
    outcomes_df = lake.read(customer_requests.OUTCOMES)
    outcome_rows_df = outcomes_df.withColumn("row", coalesce("after", "before"))
    return outcome_rows_df.select("request_id", "outcome", "row.*")
