"""Inspect topics by shard and offset. Shards may be heavily skewed, so full sorts are avoided."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    try_subtract,
    xxhash64,
)

from rowtide.functions.numbers import zero_if_null
from rowtide.functions.times import timestamp_ntz_lit
from rowtide.operators.events import parse_records, with_header
from rowtide.operators.ordered import KeyOrder, max_before
from rowtide.session import materialize, parallelism

SHARD_KEY = ("topic", "shard")

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_first_records(records: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` records of each topic, ordered by shard and offset.

    A first pass reads only positions to find the shard and offset bounds, so the scan for bodies
    can skip the rest. Each topic is ranked in buckets, and only their top records are merged.
    """

    def limit_per_group(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(
            "shard", "shard_offset", "record_id"
        )
        ranked = df.withColumn("_place", row_number().over(window))
        return ranked.where(col("_place") <= count).drop("_place")

    def limit_per_topic(df: DataFrame) -> DataFrame:
        salt = pmod(xxhash64("record_id"), lit(parallelism(df.sparkSession)))
        return limit_per_group(
            limit_per_group(df, "topic", salt) if needs_salting else df, "topic"
        )

    # Up to this threshold, Spark's window group limit already applies the limit within each task.
    needs_salting = count > int(records.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF))
    max_shard, max_offset = (
        limit_per_topic(records).agg(F.max("shard"), F.max("shard_offset")).first()
    )
    return limit_per_topic(
        records.where((col("shard") <= max_shard) & (col("shard_offset") <= max_offset))
    )


def audit_offsets(records: DataFrame, stopped_at: datetime) -> DataFrame:
    """Report each shard's size, offset gaps and consumer backlog since ``stopped_at``."""
    order = KeyOrder.measure(records, SHARD_KEY, ["shard_offset", "record_id"])
    record_stats = records.select(
        *SHARD_KEY,
        "shard_offset",
        "record_id",
        octet_length("body").alias("bytes"),
        (col("landed_at") >= timestamp_ntz_lit(stopped_at)).alias("waiting"),
    )
    with_previous = order.scan(
        record_stats, previous_offset=max_before(col("shard_offset"))
    )
    gap_size = col("shard_offset") - col("previous_offset") - 1
    return with_previous.groupBy(*SHARD_KEY).agg(
        F.count("*").alias("record_count"),
        F.min("shard_offset").alias("first_offset"),
        F.max("shard_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gap_count"),
        greatest(F.max(gap_size), lit(0)).alias("largest_gap"),
        count_if(isnull("bytes")).alias("null_bodies"),
        zero_if_null(F.sum("bytes")).alias("body_bytes"),
        count_if("waiting").alias("backlog"),
    )


def find_late_records(records: DataFrame) -> DataFrame:
    """Find records whose event time is earlier than that of a preceding record in their shard.

    A zero-delay watermark would treat these as late; ``late_ms`` reports by how much.
    """
    order = KeyOrder.measure(records, SHARD_KEY, ["shard_offset", "record_id"])
    event_times = (
        with_header(parse_records(records), "ts_ms")
        .where(isnotnull("ts_ms"))
        .select(*SHARD_KEY, "shard_offset", "record_id", col("ts_ms").alias("event_ms"))
    )
    if order.hot:
        # Splitting a hot shard reads its rows twice, so materialize to avoid parsing them twice.
        event_times = materialize(event_times)
    late_ms = try_subtract("watermark_ms", "event_ms").alias("late_ms")
    return (
        order.scan(event_times, watermark_ms=max_before(col("event_ms")))
        .where(col("event_ms") < col("watermark_ms"))
        .select("record_id", *SHARD_KEY, "event_ms", "watermark_ms", late_ms)
    )
