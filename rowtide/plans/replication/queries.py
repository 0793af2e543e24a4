"""Queries that replicate entire tables to a lake through a topic or change feed."""

import math
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, lit, when

from rowtide.functions.json_text import extract_member_value
from rowtide.jobs import backfill
from rowtide.lake import Lake
from rowtide.model import DELETE, READ, UPDATE, TableHistory, TableSpec
from rowtide.operators.events import extract_change_events
from rowtide.operators.frames import union_with_label, union_all
from rowtide.plans.data import SNAPSHOT_MS, ShopData
from rowtide.session import create_scratch_folder
from rowtide.settings import Settings
from rowtide.shop import CUSTOMERS, TABLES
from rowtide.sources.tables import REQUEST_SCHEMA, read_table, stream_table
from rowtide.sources.topics import FolderTopic
from rowtide.streaming.capture import capture
from rowtide.streaming.evolving import unpivot_inferred_columns, sync_tables
from rowtide.streaming.replicas import changes_table_name, maintain_replicas
from rowtide.streaming.runner import await_all

_SIMULATED_FAILURE_MESSAGE = "stopped on purpose, to rehearse a restart"


def replicate_any_key_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate tables with custom-named, string and composite primary keys from one topic."""
    shop = ShopData(spark, data_dir)
    work_dir = create_scratch_folder(spark, "replicas")
    customer_spec = TableSpec.of(
        "customer", "c_custkey bigint, c_name string", "c_custkey"
    )
    contacts_spec = TableSpec.of("contacts", "email string, name string", "email")
    activity_schema = "user_id bigint, event_type string, props string"
    activity_spec = TableSpec.of("activity", activity_schema, "user_id", "event_type")

    def read_log_stream(
        spec: TableSpec, table_name: str, schema: str, lsn_column: str, op: Column
    ) -> DataFrame:
        stream_df = stream_table(spark, shop.path(table_name), schema)
        timestamp_ms = lit(SNAPSHOT_MS)
        return spec.as_log(
            stream_df,
            lsn=col(lsn_column),
            op=op,
            ts_ms=timestamp_ms,
            capture_ms=timestamp_ms,
        )

    request_op = when(col("verb") == "delete", DELETE).otherwise(UPDATE)
    requests_df = read_log_stream(
        contacts_spec, "customer_requests", REQUEST_SCHEMA, "request_id", request_op
    )
    events_df = read_log_stream(
        activity_spec,
        "events",
        f"event_id bigint, {activity_schema}",
        "event_id",
        lit(UPDATE),
    )
    customers_df = read_table(spark, shop.path("customer"), customer_spec.row_schema)
    histories = [
        TableHistory(customer_spec, customers_df, None, SNAPSHOT_MS),
        TableHistory(contacts_spec, shop.snapshot(CUSTOMERS), requests_df, SNAPSHOT_MS),
        TableHistory(activity_spec, None, events_df),
    ]
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic")
    lake = Lake(spark, f"{work_dir}/lake")
    await_all(capture(histories, topic, f"{work_dir}/state", Settings(tables=".*")))
    specs = [history.spec for history in histories]
    maintain_replicas(topic.feed_stream(spark), specs, lake).awaitTermination()

    def summarize_replica(spec: TableSpec) -> DataFrame:
        change_count = count_distinct(when(col("op") != READ, col("lsn"))).alias(
            "change_count"
        )
        counts_df = (
            lake.read(changes_table_name(spec)).groupBy(spec.keys).agg(change_count)
        )
        return (
            lake.read(spec.name)
            .join(counts_df, spec.keys)
            .select(
                array([col(name).cast("string") for name in spec.keys]).alias(
                    "key_values"
                ),
                col(spec.value_names[0]).alias("label"),
                "last_lsn",
                "change_count",
            )
        )

    return union_with_label({spec.name: summarize_replica(spec) for spec in specs})


def resumable_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and consume the snapshots in chunks of up to one fifth of the rows.

    The producer and consumer are each interrupted before their third commit, then resumed.
    """
    histories = ShopData(spark, data_dir).histories()
    work_dir = create_scratch_folder(spark, "backfill")
    topic = FolderTopic(Settings.topic, f"{work_dir}/topic", backfill.PIECE_COLUMNS)
    lake = Lake(spark, f"{work_dir}/lake")
    state_dir = f"{work_dir}/state"
    chunk_size = (
        math.ceil(
            union_all(history.snapshot.select() for history in histories).count() / 5
        )
        or 1
    )

    def fail_before_third_commit(commit_number: int) -> None:
        if commit_number == 3:
            raise InterruptedError(_SIMULATED_FAILURE_MESSAGE)

    with suppress(InterruptedError):
        backfill.publish_snapshots(
            histories,
            topic,
            state_dir,
            chunk_size,
            chunk_size,
            1,
            fail_before_third_commit,
        )
    backfill.publish_snapshots(
        histories, topic, state_dir, chunk_size, chunk_size, run=2
    )
    try:
        backfill.consume_backlog(
            topic, lake, chunk_size, 1, fail_before_third_commit
        ).awaitTermination()
    except StreamingQueryException as exc:
        if _SIMULATED_FAILURE_MESSAGE not in str(exc):
            raise
    backfill.consume_backlog(topic, lake, chunk_size, run=2).awaitTermination()

    after_image = extract_member_value(col("body"), "after").alias("after_json")
    progress_columns = ["piece_no", "batch_no", "publish_run", "consume_run"]
    consumed_df = extract_change_events(lake.read(backfill.CONSUMED_TABLE))
    return consumed_df.select("table_name", "id", "op", after_image, *progress_columns)


def sync_evolving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every table in the feed to the lake; return each row's ID and inferred columns."""
    lake = Lake(spark, create_scratch_folder(spark, "evolving"))
    sync_tables(
        ShopData(spark, data_dir).feed_stream(), TABLES, lake
    ).awaitTermination()
    return unpivot_inferred_columns(lake.version())
