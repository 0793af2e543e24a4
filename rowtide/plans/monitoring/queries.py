"""Operational monitoring queries for the CDC pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from rowtide.analytics import traffic
from rowtide.analytics.forecast import forecast_volume
from rowtide.functions.times import HOUR_MS, MINUTE_MS, WEEK_MS
from rowtide.lake import Lake
from rowtide.plans.data import MID_MONTH_MS, ShopData
from rowtide.session import create_scratch_folder
from rowtide.shop import TABLES
from rowtide.sources.files import write_new_table
from rowtide.streaming.windows import METRICS, maintain_change_metrics


def change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of event count and capture lag per hour, table and operation."""
    feed_df = ShopData(spark, data_dir).feed_stream()
    lake = Lake(spark, create_scratch_folder(spark, "metrics"))
    maintain_change_metrics(feed_df, lake, HOUR_MS).awaitTermination()
    return lake.read(METRICS)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the three change logs by source transaction."""
    count_column_by_table = {
        "customers": "customer_changes",
        "orders": "order_changes",
        "order_items": "item_changes",
    }
    return traffic.summarize_transactions(
        _changes(spark, data_dir), count_column_by_table
    )


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capture gaps longer than 30 minutes and report their likely cause."""
    return traffic.find_capture_gaps(
        _changes(spark, data_dir), 30 * MINUTE_MS, margin_ms=MINUTE_MS
    )


def change_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume anomalies per table, relative to the same hour over the past week."""
    return traffic.detect_rate_anomalies(_changes(spark, data_dir))


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed rows per table, daily and overall, from stored sketches."""
    sketches_df = traffic.daily_key_sketches(_changes(spark, data_dir))
    stored_df = write_new_table(
        sketches_df, f"{create_scratch_folder(spark, 'sketches')}/changed_ids"
    )
    day_labels = explode(array(col("change_day").cast("string"), lit("all")))
    labeled_df = stored_df.withColumn("day_label", day_labels)
    return traffic.estimate_changed_rows(labeled_df, "table_name", "day_label")


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of capture lag per table and day."""
    return traffic.lag_quantiles(_changes(spark, data_dir))


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that account for at least 1% of events."""
    return traffic.find_heavy_hitters(ShopData(spark, data_dir).feed(), share=0.01)


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume per table for the week starting 22 March, based on prior weeks."""
    volume_df = traffic.hourly_volume(_changes(spark, data_dir))
    table_names = [spec.name for spec in TABLES]
    return forecast_volume(
        volume_df, table_names, from_ms=MID_MONTH_MS + WEEK_MS, hours=7 * 24
    )


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.union_change_logs(ShopData(spark, data_dir).histories())
