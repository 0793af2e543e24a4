"""Streaming aggregations over event-time windows."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    try_subtract,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.numbers import sum_amounts, zero_if_null
from rowtide.functions.times import event_time, floor_to
from rowtide.lake import Lake, Transaction
from rowtide.lake.dedup import insert_new_changes
from rowtide.lake.merge import upsert
from rowtide.model import CREATE
from rowtide.operators.events import extract_change_events, with_header
from rowtide.session import materialize
from rowtide.sources.tables import read_table
from rowtide.streaming.runner import (
    SMALL_STATE_PARTITIONS,
    append_to_folder,
    write_transactional_batches,
    with_state_partitions,
)

logger = logging.getLogger(__name__)

METRICS = "change_metrics"
WINDOWS = "windows"
SESSIONS = "sessions"
_SEEN_CHANGES_TABLE = "seen_changes"
COUNTS_SCHEMA = "window_start_ms bigint, row_count bigint"


def maintain_change_metrics(
    records: DataFrame,
    lake: Lake,
    window_ms: int,
    continuous: bool = False,
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain ``change_metrics``: event count and capture lag per window, table and operation.

    No watermark is set, because monitoring must include late events. State grows with the number
    of windows, not the number of events.
    """
    group_keys = ["window_start_ms", "schema_name", "table_name", "op"]
    lag = try_subtract("capture_ms", "ts_ms")
    metrics = (
        with_header(extract_change_events(records), "capture_ms")
        .withColumn("window_start_ms", floor_to(col("ts_ms"), window_ms))
        .groupBy(group_keys)
        .agg(
            count("*").alias("event_count"),
            avg(lag).alias("mean_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )

    def process_batch(tx: Transaction, updated_metrics: DataFrame) -> None:
        upsert(tx, METRICS, updated_metrics, group_keys)

    job_name = f"metrics per {window_ms} ms"
    rows = with_state_partitions(metrics, state_partitions)
    return write_transactional_batches(
        rows, lake, job_name, process_batch, continuous, output_mode="update"
    )


def count_closed_windows(
    changes: DataFrame,
    path: str,
    window_ms: int,
    lateness_ms: int,
    continuous: bool = False,
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Append each window's row count once event time is ``lateness_ms`` past its end.

    The window's state is then evicted and its count is final. Use :func:`report_late_rows` to
    count the late rows that were dropped.
    """
    counts = (
        changes.select(event_time(col("ts_ms")).alias("event_time"))
        .withWatermark("event_time", f"{lateness_ms} milliseconds")
        .groupBy(window("event_time", f"{window_ms} milliseconds"))
        .agg(count("*").alias("row_count"))
        .select(unix_millis("window.start").alias("window_start_ms"), "row_count")
    )
    return append_to_folder(
        with_state_partitions(counts, state_partitions), path, continuous
    )


def report_late_rows(
    log: DataFrame, path: str, window_ms: int, lateness_ms: int
) -> DataFrame:
    """Count the rows of the processed ``log`` dropped from each closed window, and log the total.

    Spark's built-in metric is unsuitable because it counts dropped partial aggregates, not rows.
    """
    emitted_counts = read_table(log.sparkSession, path, COUNTS_SCHEMA)
    watermark_ms = log.agg(F.max("ts_ms") - lateness_ms).scalar()
    input_counts = log.groupBy(
        floor_to(col("ts_ms"), window_ms).alias("window_start_ms")
    ).count()
    dropped = (col("count") - zero_if_null("row_count")).alias("dropped_rows")
    late_counts = materialize(
        input_counts.where(col("window_start_ms") + window_ms <= watermark_ms)
        .join(emitted_counts, "window_start_ms", "left")
        .where(dropped > 0)
        .select("window_start_ms", dropped)
    )
    row_count, window_count = late_counts.agg(F.sum("dropped_rows"), count("*")).first()
    if row_count:
        logger.warning(
            "%d rows came too late for %d windows in %s", row_count, window_count, path
        )
    return late_counts


def maintain_sliding_revenue(
    order_changes: DataFrame,
    lake: Lake,
    window_ms: int,
    slide_ms: int,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain ``windows``: count, revenue and maximum amount of new orders per sliding window.

    Each create event is counted exactly once, however late it or a duplicate arrives.
    """
    key = "window_start_ms"

    def aggregate_by_window(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy(key).agg(
            F.sum("order_count").alias("order_count"),
            sum_amounts("revenue").alias("revenue"),
            F.max("largest_order").alias("largest_order"),
        )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        durations = f"{window_ms} milliseconds", f"{slide_ms} milliseconds"
        new_changes = insert_new_changes(tx, _SEEN_CHANGES_TABLE, batch, ["id", "lsn"])
        windowed = new_changes.withColumn(
            "window", window(event_time(col("ts_ms")), *durations)
        )
        metrics = aggregate_by_window(
            windowed.select(
                unix_millis("window.start").alias(key),
                lit(1).alias("order_count"),
                col("total_amount").alias("revenue"),
                col("total_amount").alias("largest_order"),
            )
        )
        if WINDOWS in tx.tables:
            metrics = aggregate_by_window(
                tx.read(WINDOWS, among=metrics.select(key)).unionByName(metrics)
            )
        upsert(tx, WINDOWS, metrics, [key])

    creates = order_changes.where(col("op") == CREATE)
    rows = creates.select("id", "lsn", "ts_ms", "total_amount")
    job_name = f"revenue over {window_ms} ms, every {slide_ms} ms"
    return write_transactional_batches(rows, lake, job_name, process_batch, continuous)


def maintain_sessions(
    changes: DataFrame,
    lake: Lake,
    gap_ms: int,
    key: str = "id",
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain ``sessions``: each key's changes, sessionized with a maximum gap of ``gap_ms``.

    A late change can extend a stored session or merge two, so no session is ever final. Spark's
    session windows could only support that by rewriting their entire output on every batch. Here,
    a batch rewrites only the sessions within ``gap_ms`` of its changes.
    """

    def merge_sessions(partial_sessions: DataFrame, group_col: str) -> DataFrame:
        return (
            partial_sessions.groupBy(key, group_col)
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("change_count").alias("change_count"),
                F.max("last_lsn").alias("last_lsn"),
                max_by("last_op", "last_lsn").alias("last_op"),
            )
            .drop(group_col)
        )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        new_changes = insert_new_changes(tx, _SEEN_CHANGES_TABLE, batch, [key, "lsn"])
        # Changes in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even a hot key to one row per bucket for the window function below.
        single_event_sessions = new_changes.select(
            key,
            floor_to(col("ts_ms"), gap_ms).alias("slot"),
            col("ts_ms").alias("start_ms"),
            col("ts_ms").alias("end_ms"),
            lit(1).alias("change_count"),
            col("lsn").alias("last_lsn"),
            col("op").alias("last_op"),
        )
        partial_sessions = merge_sessions(single_event_sessions, "slot")
        existing_sessions = None
        if SESSIONS in tx.tables:
            partial_sessions = tx.stage(partial_sessions)
            bounds = partial_sessions.select(
                key, col("start_ms") - gap_ms, col("end_ms") + gap_ms
            )
            is_same_key = col(key) == col("_key")
            is_within_gap = (col("end_ms") >= col("_from")) & (
                col("start_ms") <= col("_to")
            )
            existing_sessions = tx.stage(
                tx.read(SESSIONS, among=partial_sessions.select(key).distinct()).join(
                    bounds.toDF("_key", "_from", "_to"),
                    is_same_key & is_within_gap,
                    "left_semi",
                )
            )
            partial_sessions = partial_sessions.unionByName(existing_sessions)
        window_spec = Window.partitionBy(key).orderBy("start_ms", "last_lsn")
        previous_end_ms = F.max("end_ms").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = partial_sessions.withColumn(
            "opens", col("start_ms") - previous_end_ms > gap_ms
        ).withColumn("session", count_if("opens").over(window_spec))
        upsert(
            tx,
            SESSIONS,
            merge_sessions(sessionized, "session"),
            [key, "start_ms"],
            retract=existing_sessions,
        )

    rows = changes.select(key, "lsn", "op", "ts_ms")
    return write_transactional_batches(
        rows, lake, f"sessions with gaps of {gap_ms} ms", process_batch, continuous
    )
