"""Queries over the raw change feed that do not require a table snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rowtide.jobs import dead_letters
from rowtide.jobs.export import export_simplified
from rowtide.lake import Lake
from rowtide.operators import drift, envelope, events
from rowtide.plans.data import CLOCK_MS, ShopData
from rowtide.session import create_scratch_folder
from rowtide.settings import Settings
from rowtide.shop import ORDERS, TABLES
from rowtide.sources.topics import FolderTopic


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record body by JSON type and serialize it as compact JSON."""
    return events.classify_json(ShopData(spark, data_dir).feed())


def event_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw operation code, or ``unknown``."""
    return events.with_labels(ShopData(spark, data_dir).feed()).select(
        "record_id", "operation"
    )


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw source table name, or ``unknown``."""
    return events.with_labels(ShopData(spark, data_dir).feed()).select(
        "record_id", "table_name"
    )


def event_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed by counting records per operation and table, including malformed ones."""
    labeled_df = events.with_labels(ShopData(spark, data_dir).feed())
    return labeled_df.groupBy("operation", "table_name").agg(
        count("*").alias("record_count")
    )


def after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's after image as JSON."""
    return events.extract_images(ShopData(spark, data_dir).feed(), "after")


def before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's before image as JSON."""
    return events.extract_images(ShopData(spark, data_dir).feed(), "before")


def event_image_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all row images into one row per field for cross-table search."""
    return events.explode_image_fields(ShopData(spark, data_dir).feed())


def simplify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event into operation, table, processing time and row image columns."""
    return events.with_simplified_event(
        ShopData(spark, data_dir).feed(), CLOCK_MS
    ).select(
        "record_id",
        "simplified.operation",
        col("simplified.table").alias("table_name"),
        col("simplified.timestamp").alias("processed_ms"),
        col("simplified.before").alias("before_json"),
        col("simplified.after").alias("after_json"),
    )


def serialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record as one line of compact JSON, or ``null`` if parsing fails."""
    parsed_df = events.parse_records(ShopData(spark, data_dir).feed())
    return parsed_df.select("record_id", events.compact_body().alias("line"))


def export_simplified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the simplified events as JSON lines, reporting malformed records on the way."""
    output_dir = f"{create_scratch_folder(spark, 'export')}/events"
    return export_simplified(ShopData(spark, data_dir).feed(), output_dir, CLOCK_MS)


def schema_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to records from any table in the default database schema."""
    allowed_df = events.filter_allowed_records(
        ShopData(spark, data_dir).feed(), Settings.schemas
    )
    return allowed_df.select("record_id", "schema_name", "table_name", "body")


def table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed by name pattern to the order tables in the public and audit schemas."""
    feed_df = ShopData(spark, data_dir).feed()
    allowed_df = events.filter_allowed_records(
        feed_df, "public,audit", "public[.]order_.*,.*[.]orders"
    )
    return allowed_df.select("record_id", "schema_name", "table_name", "body")


def typed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's order events with exact decimals and timezone-naive timestamps."""
    return envelope.typed_changes(ShopData(spark, data_dir).feed(), ORDERS)


def dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid records and dead letters; return dead letters with reasons."""
    output_dir = f"{create_scratch_folder(spark, 'dead-letters')}/records"
    _, dead_letters_df = dead_letters.split_dead_letters(
        ShopData(spark, data_dir).feed(), TABLES, output_dir
    )
    return dead_letters_df.select("record_id", "reason", "body")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover wrapped and double-encoded events and republish those that are not duplicates."""
    work_dir = create_scratch_folder(spark, "recovery")
    lake = Lake(spark, f"{work_dir}/lake")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    dead_letters.replay_dead_letters(ShopData(spark, data_dir).feed(), lake, topic)
    return lake.read(dead_letters.RECOVERED).drop("body")


def schema_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's observed column sets with the columns added or removed."""
    return drift.detect_schema_changes(ShopData(spark, data_dir).feed())


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column's observed JSON types against the declared table schemas."""
    return drift.detect_type_drift(ShopData(spark, data_dir).feed(), TABLES)
