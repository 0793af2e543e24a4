"""Record a streaming query's per-batch progress metrics in a monitoring table."""

from collections.abc import Sequence
from queue import SimpleQueue
from threading import Event

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    inline,
    lit,
    try_divide,
    try_subtract,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery, listener

from rowtide.lake import Lake
from rowtide.lake.merge import upsert
from rowtide.streaming.relay import RELAY_METRICS

PROGRESS_TABLE = "stream_progress"

_PROGRESS_RETENTION_CONF = "spark.sql.streaming.numRecentProgressUpdates"
_TIMEOUT_SECONDS = 120
# The fields to record from Spark's progress report.
_REPORT_SCHEMA = f"""
    id string, runId string, batchId bigint, timestamp timestamp, batchDuration bigint,
    sources array<struct<numInputRows: bigint>>,
    durationMs struct<addBatch: bigint>,
    stateOperators array<struct<numRowsTotal: bigint, memoryUsedBytes: bigint>>,
    observedMetrics struct<
        {RELAY_METRICS}: struct<rows: bigint, oldest_event_ms: bigint, newest_event_ms: bigint>
    >
"""


def monitor_query(
    query: StreamingQuery, lake: Lake, interval_seconds: int = 30
) -> None:
    """Await a newly started query, recording every batch's progress even if the query fails."""
    collector, last_batch_id = _ProgressCollector(query.runId), -1

    def flush_reports() -> int:
        # An idle query also reports progress, using the id of the batch it has yet to run.
        pending = [collector.reports.get() for _ in range(collector.reports.qsize())]
        completed = {
            r.batchId: r
            for r in pending
            if r.batchId > last_batch_id and "addBatch" in r.durationMs
        }
        record_progress(list(completed.values()), lake)
        return max(completed, default=last_batch_id)

    lake.spark.streams.addListener(collector)
    try:
        was_active = query.isActive
        recent_reports = query.recentProgress
        if (
            len(recent_reports)
            >= int(lake.spark.conf.get(_PROGRESS_RETENTION_CONF)) - 1
        ):
            raise RuntimeError(
                "the query has run for too long to recall all its batches"
            )
        for report in recent_reports:
            collector.reports.put(report)
        try:
            while not query.awaitTermination(interval_seconds):
                last_batch_id = flush_reports()
        finally:
            has_all_reports = (
                query.isActive
                or not was_active
                or collector.ended.wait(_TIMEOUT_SECONDS)
            )
            flush_reports()
        if not has_all_reports:
            raise TimeoutError("Spark has not delivered the query's last reports")
    finally:
        lake.spark.streams.removeListener(collector)


class _ProgressCollector(listener.StreamingQueryListener):
    """Collect every progress report of one run. The query itself retains only the last 100."""

    def __init__(self, run_id: str) -> None:
        self.run_id = run_id
        self.reports = SimpleQueue()
        self.ended = Event()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        if str(event.progress.runId) == self.run_id:
            self.reports.put(event.progress)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if str(event.runId) == self.run_id:
            self.ended.set()


def record_progress(
    reports: Sequence[listener.StreamingQueryProgress], lake: Lake
) -> None:
    """Upsert Spark's progress reports into ``stream_progress``, one row per batch.

    The delay columns hold the age of the newest and oldest relayed events when their batch ended.
    """
    if not reports and PROGRESS_TABLE in lake.version().tables:
        return

    def sum_array(column: str) -> Column:
        return aggregate(column, lit(0).cast("bigint"), lambda acc, x: acc + x)

    json_reports = lit([report.json for report in reports]).cast("array<string>")
    json_rows = lake.spark.tvf.explode(json_reports).toDF("text")
    started_ms = unix_millis("timestamp")
    input_rows = sum_array("sources.numInputRows")
    ended_ms = started_ms + col("batchDuration")
    relay_metrics = col("observedMetrics")[RELAY_METRICS]
    rows = json_rows.select(inline(array(from_json("text", _REPORT_SCHEMA)))).select(
        col("id").alias("query_id"),
        col("batchId").alias("batch_id"),
        col("runId").alias("run_id"),
        started_ms.alias("started_ms"),
        col("batchDuration").alias("duration_ms"),
        input_rows.alias("input_rows"),
        relay_metrics["rows"].alias("output_rows"),
        try_divide(input_rows * 1000, "batchDuration").alias("rows_per_second"),
        try_subtract(ended_ms, relay_metrics["newest_event_ms"]).alias(
            "least_delay_ms"
        ),
        try_subtract(ended_ms, relay_metrics["oldest_event_ms"]).alias(
            "greatest_delay_ms"
        ),
        sum_array("stateOperators.numRowsTotal").alias("state_rows"),
        sum_array("stateOperators.memoryUsedBytes").alias("state_bytes"),
    )
    with lake.transaction() as tx:
        upsert(tx, PROGRESS_TABLE, rows, ["query_id", "batch_id"])
