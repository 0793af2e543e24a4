"""Resumable table backfills through a topic. A restart repeats only the uncommitted step."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.lake import Lake, Transaction
from rowtide.lake.outbox import is_sent, send_once
from rowtide.model import TableHistory
from rowtide.sources.topics import Topic
from rowtide.streaming.capture import iter_snapshot_chunks, open_publish_state
from rowtide.streaming.runner import write_transactional_batches

CONSUMED_TABLE = "consumed"
# Lineage columns that a folder-backed topic stores with each record.
PIECE_COLUMNS = ("piece_no bigint", "publish_run int")
_BATCH_COLUMNS = "batch_no bigint, consume_run int"

# Called with the chunk or batch number just before each commit. May raise to abort the job.
PreCommitHook = Callable[[int], None]


def publish_snapshots(
    tables: Sequence[TableHistory],
    topic: Topic,
    state_folder: str,
    chunk_rows: int | None,
    batch_rows: int,
    run: int = 1,
    before_commit: PreCommitHook | None = None,
) -> None:
    """Publish every row as a read event, in numbered chunks of at most ``chunk_rows`` rows.

    A committed chunk is never resent, even by a capture job that reuses the state folder.
    For a folder-backed topic, files are sized to be consumed in batches of ``batch_rows``.
    """
    chunk_no = 0
    topic.create(tables[0].spark)
    for table in tables:
        lake = open_publish_state(table, state_folder)
        for chunk_name, events in iter_snapshot_chunks(table, lake, chunk_rows):
            chunk_no += 1
            if not is_sent(chunk_name, lake):
                lineage_cols = {
                    "piece_no": lit(chunk_no).cast("bigint"),
                    "publish_run": lit(run),
                }
                if before_commit:
                    before_commit(chunk_no)
                send_once(
                    events.withColumns(lineage_cols),
                    topic,
                    chunk_name,
                    lake,
                    batch_rows,
                )


def consume_backlog(
    topic: Topic,
    lake: Lake,
    batch_rows: int,
    run: int = 1,
    before_commit: PreCommitHook | None = None,
) -> StreamingQuery:
    """Append new topic records to the ``consumed`` table in numbered, bounded batches."""
    records = topic.feed_stream(lake.spark, batch_rows)

    def declare_table(tx: Transaction) -> None:
        tx.declare(
            CONSUMED_TABLE,
            StructType([*records.schema, *StructType.fromDDL(_BATCH_COLUMNS)]),
        )

    def append_batch(tx: Transaction, batch: DataFrame) -> None:
        batch_no = tx.notes.get("batches", 0) + 1
        lineage_cols = {
            "batch_no": lit(batch_no).cast("bigint"),
            "consume_run": lit(run),
        }
        # Spark sometimes writes empty files, which must not advance the batch counter.
        if not tx.append(CONSUMED_TABLE, batch.withColumns(lineage_cols)).isEmpty():
            tx.notes["batches"] = batch_no
            if before_commit:
                before_commit(batch_no)

    return write_transactional_batches(
        records, lake, "a backlog", append_batch, seed=declare_table
    )
