"""Queries that publish to or consume from a topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.lake import Lake
from rowtide.operators import events, offsets
from rowtide.operators.frames import union_with_label
from rowtide.plans.data import BACKFILL_BATCHES, ShopData
from rowtide.session import create_scratch_folder
from rowtide.settings import Settings
from rowtide.shop import TABLES
from rowtide.sources.tables import (
    FEED_SCHEMA,
    read_table,
    replay_in_batches,
    repartition_for_parallelism,
)
from rowtide.sources.topics import RECORD_SCHEMA, FolderTopic
from rowtide.streaming import delivery, progress, relay
from rowtide.streaming.capture import capture
from rowtide.streaming.runner import append_to_folder, await_all, start


def capture_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the three tables, tail their logs and publish each change once as JSON."""
    shop = ShopData(spark, data_dir)
    work_dir = create_scratch_folder(spark, "capture")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    await_all(
        capture(
            [shop.live_history(spec) for spec in TABLES], topic, f"{work_dir}/state"
        )
    )
    event_key_schema = "table_name string, id bigint, lsn bigint, op string"
    return topic.read(spark, f"{event_key_schema}, {RECORD_SCHEMA}")


def relay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay ingested events from the allowed tables to one topic, unmodified."""
    work_dir = create_scratch_folder(spark, "relay")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    relay.relay(
        ShopData(spark, data_dir).feed_stream(), topic, f"{work_dir}/state"
    ).awaitTermination()
    return topic.read(spark, f"record_id bigint, {RECORD_SCHEMA}, event_ms bigint")


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ingested record body to one topic without validation or a message key."""
    work_dir = create_scratch_folder(spark, "sink")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    bodies_df = (
        ShopData(spark, data_dir).feed_stream(spread=False).select("record_id", "body")
    )
    start(
        topic.stream_writer(bodies_df, f"{work_dir}/state"), f"{work_dir}/state"
    ).awaitTermination()
    return topic.read(spark, f"record_id bigint, {RECORD_SCHEMA}")


def change_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feed record's source, operation, position and timestamps into a table."""
    headers_df = events.scan_headers(ShopData(spark, data_dir).feed_stream())
    output_dir = create_scratch_folder(spark, "headers")
    append_to_folder(headers_df, output_dir).awaitTermination()
    return read_table(spark, output_dir, headers_df.schema)


def exactly_once_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table, deduplicating redelivered changes."""
    lake = Lake(spark, create_scratch_folder(spark, "delivery"))
    delivery.deliver_exactly_once(
        ShopData(spark, data_dir).feed_stream(), lake
    ).awaitTermination()
    return lake.read(delivery.EVENTS).drop("row_key")


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the feed to independent sinks: an archive, one per table and one for deletes."""
    streams_by_sink = relay.routes(
        ShopData(spark, data_dir).feed_stream(spread=False), TABLES
    )
    output_dir = create_scratch_folder(spark, "sinks")
    await_all(relay.fan_out(streams_by_sink, output_dir))
    schema = "record_id bigint, body string"
    return union_with_label(
        {
            sink: read_table(spark, f"{output_dir}/{sink}", schema)
            for sink in streams_by_sink
        },
        "sink",
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change topic from the earliest offset as a new consumer group."""
    feed_df = ShopData(spark, data_dir).feed_stream(spread=False)
    groups_dir = create_scratch_folder(spark, "groups")
    relay.replay_topic(feed_df, groups_dir).awaitTermination()
    return read_table(spark, relay.consumer_group_path(groups_dir), FEED_SCHEMA).drop(
        "topic"
    )


def keyed_compacted_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest event per row key to a compacted topic for fast consumer bootstrap."""
    topic = FolderTopic(
        f"{Settings.topic}_compacted", create_scratch_folder(spark, "compacted")
    )
    latest_df = events.get_latest_event_per_row(ShopData(spark, data_dir).feed())
    topic.publish_compacted(latest_df)
    return topic.read(spark, latest_df.schema.toDDL())


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each topic to confirm that data is arriving."""
    first_records_df = offsets.get_first_records(
        ShopData(spark, data_dir).feed(spread=False), count=1
    )
    return first_records_df.select(
        "record_id", "topic", "shard", "shard_offset", "body"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's size, offset gaps and lag for a consumer stopped on 22 March."""
    feed_df = ShopData(spark, data_dir).feed(spread=False)
    return offsets.audit_offsets(feed_df, datetime(2025, 3, 22))


def monotonic_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late records that violate monotonic event-time ordering within a shard."""
    return offsets.find_late_records(ShopData(spark, data_dir).feed())


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed and record row count, throughput, latency and state size per micro-batch."""
    feed_path = ShopData(spark, data_dir).path("change_feed")
    work_dir = create_scratch_folder(spark, "progress")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    metrics_lake = Lake(spark, f"{work_dir}/monitor")
    stream_df = replay_in_batches(
        spark, feed_path, FEED_SCHEMA, "record_id", BACKFILL_BATCHES
    )
    repartitioned_df = repartition_for_parallelism(stream_df, feed_path, "record_id")
    progress.monitor_query(
        relay.relay(repartitioned_df, topic, f"{work_dir}/state"), metrics_lake
    )
    return metrics_lake.read(progress.PROGRESS_TABLE).drop("query_id", "run_id")
