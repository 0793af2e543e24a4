"""Start streaming queries and commit their batches to a lake exactly once."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.lake import Lake, Transaction
from rowtide.lake.upkeep import compact_if_needed
from rowtide.session import SHUFFLE_PARTITIONS_CONF

# How often a continuously running job commits its output and records its progress.
COMMIT_INTERVAL = "60 seconds"
# Key in ``Transaction.notes`` for a batch identifier that is stable across retries.
BATCH_NAME = "batch"
SMALL_STATE_PARTITIONS = 8


def start(
    writer: DataStreamWriter, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location."""
    trigger = (
        {"processingTime": COMMIT_INTERVAL} if continuous else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def with_state_partitions(rows: DataFrame, max_partitions: int) -> DataFrame:
    """Rebind the stream to a new session with at most ``max_partitions`` state store partitions.

    A new query is permanently assigned one state store per shuffle partition, and writes a file
    for each in every batch. On a large cluster that means thousands of files, for state that may
    be only one row per hour.
    """
    spark = rows.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    new_session.conf.set(
        SHUFFLE_PARTITIONS_CONF,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), max_partitions),
    )
    rows.createGlobalTempView(view)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


def await_all(queries: Sequence[StreamingQuery], stop_together: bool = False) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    A failure leaves the other queries running unless ``stop_together`` is set.
    """
    running, failures = list(queries), []
    while running:
        query = running.pop(0)
        try:
            if not query.awaitTermination(timeout=1):
                running.append(query)
        except StreamingQueryException as failure:
            failures.append(failure)
            for other in running if stop_together else ():
                other.stop()
    if failures:
        raise failures[0]


def append_to_folder(
    rows: DataFrame, path: str, continuous: bool = False
) -> StreamingQuery:
    """Append a stream to a Parquet table through Spark's exactly-once file sink.

    The sink's metadata log is tied to one checkpoint, so the checkpoint is stored under ``path``.
    """
    writer = rows.writeStream.format("parquet").option("path", path)
    return start(writer, f"{path}/_checkpoint", continuous)


def write_transactional_batches(
    rows: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    continuous: bool = False,
    output_mode: str = "append",
    seed: Callable[[Transaction], None] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch, each in its own lake transaction.

    The batch id is committed along with the rows, making writes idempotent. If the job fails
    before Spark checkpoints a committed batch, the replayed batch is detected and skipped.

    The first run registers ``job_name`` as the lake's owner and calls ``seed``. The name should
    include the parameters that the stored tables depend on, so that a restart with different
    values is rejected.
    """
    with lake.transaction() as tx:
        if "job" not in tx.notes and seed:
            seed(tx)
        if tx.notes.setdefault("job", job_name) != job_name:
            raise ValueError(
                f"{lake.path} holds {tx.notes['job']}; use another lake for {job_name}"
            )
    checkpoint = lake.root / "_checkpoint"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, so they are tracked per query id.
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        progress_key = f"batch of {query_id}"
        with Lake(batch.sparkSession, lake.path).transaction() as tx:
            if batch_id > tx.notes.get(progress_key, -1):
                tx.notes.update(
                    {progress_key: batch_id, BATCH_NAME: f"{query_id}-{batch_id}"}
                )
                compact_if_needed(tx)
                process_batch(tx, batch)
            else:
                # Stateful operators save their state only if the batch is computed.
                batch.write.format("noop").mode("append").save()

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(writer, checkpoint.path, continuous)
