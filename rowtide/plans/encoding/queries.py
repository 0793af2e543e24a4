"""Queries that demonstrate how rows and values are serialized to JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, parse_json, struct
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from rowtide.functions.codec import decode, encode, json_with_nulls
from rowtide.functions.json_values import get_value
from rowtide.model import ColumnSpec, TableSpec, snapshot_to_changes
from rowtide.operators.envelope import encode_events, multiplex
from rowtide.operators.frames import with_pushdown_barrier, union_all
from rowtide.plans.data import SNAPSHOT_MS, ShopData
from rowtide.shop import MONEY, TABLES
from rowtide.sources.tables import repartition_for_parallelism

# Two tables from a wholesale database, captured using only these specs.
WHOLESALE_TABLES = (
    TableSpec(
        "customer",
        (
            ColumnSpec("c_custkey", LongType()),
            ColumnSpec("c_name", StringType()),
            ColumnSpec("c_nationkey", IntegerType()),
            ColumnSpec("c_acctbal", MONEY),
            ColumnSpec("c_mktsegment", StringType()),
        ),
        key="c_custkey",
    ),
    TableSpec(
        "orders",
        (
            ColumnSpec("o_orderkey", LongType()),
            ColumnSpec("o_custkey", LongType()),
            ColumnSpec("o_orderstatus", StringType()),
            ColumnSpec("o_totalprice", MONEY),
            ColumnSpec("o_orderdate", TimestampNTZType()),
            ColumnSpec("o_orderpriority", StringType()),
        ),
        key="o_orderkey",
    ),
)


def initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each row of the wholesale tables as a read event. Their files store amounts as doubles."""

    def build_read_events(spec: TableSpec) -> DataFrame:
        path = ShopData(spark, data_dir).path(spec.name)
        snapshot_df = repartition_for_parallelism(
            spark.read.parquet(path), path, spec.sole_key
        )
        return snapshot_to_changes(snapshot_df, spec, SNAPSHOT_MS)

    return multiplex((spec, build_read_events(spec)) for spec in WHOLESALE_TABLES)


def multiplex_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three logs with different schemas, tagged by table and with row images as JSON."""
    shop = ShopData(spark, data_dir)
    return multiplex((spec, shop.log(spec)) for spec in TABLES)


def encode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the three logs as a complete JSON change event."""
    shop = ShopData(spark, data_dir)
    return union_all(encode_events(shop.log(spec), spec) for spec in TABLES)


def decimal_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot decimal encoded as a string and decoded back from JSON."""
    return _round_trip_json(ShopData(spark, data_dir), DecimalType)


def timestamp_as_micros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot timestamp encoded as epoch microseconds and decoded back from JSON."""
    return _round_trip_json(ShopData(spark, data_dir), TimestampNTZType)


def _round_trip_json(shop: ShopData, data_type: type[DataType]) -> DataFrame:
    def round_trip_column(spec: TableSpec, column: ColumnSpec) -> DataFrame:
        encoded_df = shop.snapshot(spec).withColumn(
            "carried", encode(col(column.name), column.type)
        )
        image = parse_json(json_with_nulls(struct("carried")))
        return with_pushdown_barrier(
            encoded_df, received=get_value(image, "$.carried")
        ).select(
            lit(spec.name).alias("table_name"),
            "id",
            lit(column.name).alias("column_name"),
            "carried",
            decode(col("received"), column.type).alias("restored"),
        )

    return union_all(
        round_trip_column(s, c)
        for s in TABLES
        for c in s.columns
        if isinstance(c.type, data_type)
    )
